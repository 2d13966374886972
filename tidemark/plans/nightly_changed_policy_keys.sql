-- Policies changed in POLICY_DELTA's nightly window, stamped with its upper bound.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s)
SELECT DISTINCT p.policy_id, win.hi AS extracted_at
FROM policies p, win
WHERE p.changed_at >= win.lo AND p.changed_at < win.hi AND p.policy_id IS NOT NULL
