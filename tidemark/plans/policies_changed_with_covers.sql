-- Policies changed themselves or through a changed cover's foreign key; orphans pass.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s)
SELECT policy_id FROM policies, win WHERE changed_at >= lo AND changed_at < hi AND policy_id IS NOT NULL
UNION
SELECT policy_id FROM policy_covers, win WHERE changed_at >= lo AND changed_at < hi AND policy_id IS NOT NULL
