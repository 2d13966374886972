-- Policy staging accumulated over the run ending 2026-04-15 01:40:00 and the nightly run.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s),
k1 AS (
    SELECT DISTINCT policy_id FROM policies
    WHERE changed_at >= TIMESTAMP '2026-04-14 01:25:00' AND changed_at < TIMESTAMP '2026-04-15 01:40:00'
),
k2 AS (SELECT DISTINCT policy_id FROM policies, win WHERE changed_at >= lo AND changed_at < hi)
SELECT policy_id, TIMESTAMP '2026-04-16 01:00:00' AS extracted_at FROM k2
UNION ALL
SELECT policy_id, TIMESTAMP '2026-04-15 01:40:00' FROM k1 WHERE policy_id NOT IN (SELECT policy_id FROM k2)
