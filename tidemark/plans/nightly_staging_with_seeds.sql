-- Nightly policy staging with the requested seed keys added.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s),
staged AS (SELECT DISTINCT policy_id FROM policies, win WHERE changed_at >= lo AND changed_at < hi),
seeds AS (
    SELECT DISTINCT record_id AS policy_id FROM refresh_requests
    WHERE upper(regexp_replace(table_source, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g')) = 'POLICIES' AND record_id IS NOT NULL
)
SELECT policy_id, TIMESTAMP '2026-04-16 01:00:00' AS extracted_at FROM staged
UNION ALL
SELECT policy_id, TIMESTAMP '2026-04-16 01:30:00' FROM seeds WHERE policy_id NOT IN (SELECT policy_id FROM staged)
