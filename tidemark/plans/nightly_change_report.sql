-- Old and new fact values of every policy the nightly run touched.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s),
delta AS (
    SELECT p.policy_id FROM policies p, win WHERE p.changed_at >= win.lo AND p.changed_at < win.hi
    UNION
    SELECT q.record_id FROM refresh_queue q
    WHERE q.status = 'PENDING' AND q.batch_name = 'BATCH_POL' AND q.table_source = 'POLICIES'
      AND EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = q.record_id)
)
SELECT d.policy_id,
       CASE WHEN f.policy_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action,
       f.premium AS old_premium, p.premium AS new_premium,
       f.status AS old_status, p.status AS new_status,
       f.agent_id AS old_agent_id, p.agent_id AS new_agent_id,
       f.policy_id IS NULL
         OR f.premium IS DISTINCT FROM p.premium
         OR f.status IS DISTINCT FROM p.status
         OR f.agent_id IS DISTINCT FROM p.agent_id AS changed
FROM delta d
JOIN policies p ON p.policy_id = d.policy_id
LEFT JOIN policy_fact f ON f.policy_id = d.policy_id
