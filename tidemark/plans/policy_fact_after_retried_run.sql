-- The policy fact after the nightly run retried at 2026-04-16 01:40:00.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:40:00' AS hi FROM s),
delta AS (
    SELECT p.policy_id FROM policies p, win WHERE p.changed_at >= win.lo AND p.changed_at < win.hi
    UNION
    SELECT q.record_id FROM refresh_queue q
    WHERE q.status = 'PENDING' AND q.batch_name = 'BATCH_POL' AND q.table_source = 'POLICIES'
),
incoming AS (
    SELECT p.* FROM policies p WHERE p.policy_id IN (SELECT policy_id FROM delta)
),
merged AS (
    SELECT f.policy_id,
           CASE WHEN i.policy_id IS NOT NULL THEN i.premium ELSE f.premium END AS premium,
           f.contract_date,
           CASE WHEN i.policy_id IS NOT NULL THEN i.agent_id ELSE f.agent_id END AS agent_id,
           f.product_code,
           CASE WHEN i.policy_id IS NOT NULL THEN i.status ELSE f.status END AS status,
           f.inserted_at,
           CASE WHEN i.policy_id IS NOT NULL THEN TIMESTAMP '2026-04-16 01:40:00' ELSE f.updated_at END AS updated_at
    FROM policy_fact f
    LEFT JOIN incoming i ON i.policy_id = f.policy_id
    UNION ALL
    SELECT i.policy_id, i.premium, i.contract_date, i.agent_id, i.product_code, i.status,
           TIMESTAMP '2026-04-16 01:40:00' AS inserted_at, CAST(NULL AS TIMESTAMP) AS updated_at
    FROM incoming i
    WHERE NOT EXISTS (SELECT 1 FROM policy_fact f WHERE f.policy_id = i.policy_id)
)
SELECT * FROM merged
