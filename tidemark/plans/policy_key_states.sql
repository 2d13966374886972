-- Every policy key of the source or the fact, classified.
SELECT coalesce(p.policy_id, f.policy_id) AS policy_id,
       CASE WHEN f.policy_id IS NULL THEN 'MISSING_IN_FACT'
            WHEN p.policy_id IS NULL THEN 'DELETED_AT_SOURCE'
            WHEN p.premium IS DISTINCT FROM f.premium OR p.status IS DISTINCT FROM f.status
              OR p.agent_id IS DISTINCT FROM f.agent_id THEN 'STALE'
            ELSE 'CURRENT' END AS state,
       p.changed_at AS source_changed_at,
       f.updated_at AS fact_updated_at
FROM policies p FULL OUTER JOIN policy_fact f ON p.policy_id = f.policy_id
