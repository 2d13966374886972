-- The policy fact after POLICY_HISTORY_LOAD ran in 180-day chunks up to 2026-04-16 01:00:00.
WITH RECURSIVE s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_HISTORY_LOAD')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
chunks AS (
    SELECT 1 AS k, last_success_run AS m, chunk_days AS c FROM s
    UNION ALL
    SELECT k + 1, least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00'), c FROM chunks
    WHERE least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00') < TIMESTAMP '2026-04-16 01:00:00'
),
w AS (SELECT k, m - INTERVAL 15 MINUTE AS lo, least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00') AS hi FROM chunks),
hits AS (
    SELECT p.policy_id, count(*) AS runs
    FROM policies p JOIN w ON p.changed_at >= w.lo AND p.changed_at < w.hi
    GROUP BY p.policy_id
),
incoming AS (SELECT p.*, h.runs FROM policies p JOIN hits h USING (policy_id))
SELECT f.policy_id,
       CASE WHEN i.policy_id IS NOT NULL THEN i.premium ELSE f.premium END AS premium,
       f.contract_date,
       CASE WHEN i.policy_id IS NOT NULL THEN i.agent_id ELSE f.agent_id END AS agent_id,
       f.product_code,
       CASE WHEN i.policy_id IS NOT NULL THEN i.status ELSE f.status END AS status,
       f.inserted_at,
       CASE WHEN i.policy_id IS NOT NULL THEN TIMESTAMP '2026-04-16 01:00:00' ELSE f.updated_at END AS updated_at
FROM policy_fact f LEFT JOIN incoming i ON i.policy_id = f.policy_id
UNION ALL
SELECT i.policy_id, i.premium, i.contract_date, i.agent_id, i.product_code, i.status,
       TIMESTAMP '2026-04-16 01:00:00' AS inserted_at,
       CASE WHEN i.runs > 1 THEN TIMESTAMP '2026-04-16 01:00:00' END AS updated_at
FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM policy_fact f WHERE f.policy_id = i.policy_id)
