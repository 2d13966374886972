-- Existing policies that have a cover changed in the window.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s)
SELECT DISTINCT p.policy_id FROM policies p
WHERE EXISTS (SELECT 1 FROM policy_covers c, win
              WHERE c.policy_id = p.policy_id AND c.changed_at >= win.lo AND c.changed_at < win.hi)
