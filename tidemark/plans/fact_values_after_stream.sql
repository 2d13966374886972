-- The fact's overwritten values after applying every policy's newest dated version.
WITH l AS (
    SELECT * FROM (SELECT DISTINCT * FROM policy_changes WHERE changed_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(f.policy_id, l.policy_id) AS policy_id,
       CASE WHEN l.policy_id IS NOT NULL THEN l.premium ELSE f.premium END AS premium,
       CASE WHEN l.policy_id IS NOT NULL THEN l.agent_id ELSE f.agent_id END AS agent_id,
       CASE WHEN l.policy_id IS NOT NULL THEN l.status ELSE f.status END AS status,
       l.changed_at AS source_changed_at
FROM policy_fact f FULL OUTER JOIN l ON f.policy_id = l.policy_id
