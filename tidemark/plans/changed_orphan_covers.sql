-- Covers changed in the window whose policy does not exist.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s)
SELECT c.cover_id, c.policy_id, c.changed_at FROM policy_covers c, win
WHERE c.changed_at >= win.lo AND c.changed_at < win.hi AND c.policy_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id)
