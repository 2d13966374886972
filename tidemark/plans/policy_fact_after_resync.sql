-- The policy fact after comparing it with the whole source, deleted policies flagged.
SELECT coalesce(f.policy_id, p.policy_id) AS policy_id,
       CASE WHEN p.policy_id IS NULL THEN f.premium ELSE p.premium END AS premium,
       CASE WHEN f.policy_id IS NULL THEN p.contract_date ELSE f.contract_date END AS contract_date,
       CASE WHEN p.policy_id IS NULL THEN f.agent_id ELSE p.agent_id END AS agent_id,
       CASE WHEN f.policy_id IS NULL THEN p.product_code ELSE f.product_code END AS product_code,
       CASE WHEN p.policy_id IS NULL THEN f.status ELSE p.status END AS status,
       CASE WHEN f.policy_id IS NULL THEN TIMESTAMP '2026-04-16 03:00:00' ELSE f.inserted_at END AS inserted_at,
       CASE WHEN f.policy_id IS NOT NULL AND p.policy_id IS NOT NULL
                 AND (f.premium, f.agent_id, f.status) IS DISTINCT FROM (p.premium, p.agent_id, p.status)
            THEN TIMESTAMP '2026-04-16 03:00:00' ELSE f.updated_at END AS updated_at,
       CASE WHEN p.policy_id IS NULL THEN TIMESTAMP '2026-04-16 03:00:00' END AS deleted_at
FROM policy_fact f
FULL OUTER JOIN policies p ON p.policy_id = f.policy_id
