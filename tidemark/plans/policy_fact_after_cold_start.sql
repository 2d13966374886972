-- The policy fact after a cold start extracting everything since 1900.
WITH delta AS (
    SELECT policy_id FROM policies
    WHERE changed_at >= TIMESTAMP '1900-01-01 00:00:00' AND changed_at < TIMESTAMP '2026-04-16 01:00:00'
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
           CASE WHEN i.policy_id IS NOT NULL THEN TIMESTAMP '2026-04-16 01:00:00' ELSE f.updated_at END AS updated_at
    FROM policy_fact f
    LEFT JOIN incoming i ON i.policy_id = f.policy_id
    UNION ALL
    SELECT i.policy_id, i.premium, i.contract_date, i.agent_id, i.product_code, i.status,
           TIMESTAMP '2026-04-16 01:00:00' AS inserted_at, CAST(NULL AS TIMESTAMP) AS updated_at
    FROM incoming i
    WHERE NOT EXISTS (SELECT 1 FROM policy_fact f WHERE f.policy_id = i.policy_id)
)
SELECT * FROM merged
