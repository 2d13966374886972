-- Per arrival month, the policies that the streaming upsert inserts or updates and the change it applies.
WITH candidates AS (
    SELECT DISTINCT * FROM policy_changes WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id, date_trunc('month', ingested_at)
                               ORDER BY changed_at DESC, change_id DESC) = 1
),
compared AS (
    SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS batch_month,
           max((changed_at, change_id)) OVER (
               PARTITION BY policy_id ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS applied
    FROM candidates
)
SELECT batch_month, policy_id,
       CASE WHEN applied IS NULL AND policy_id NOT IN (SELECT policy_id FROM policy_fact) THEN 'INSERT' ELSE 'UPDATE' END AS action,
       change_id, changed_at, premium, status, agent_id
FROM compared
WHERE applied IS NULL OR (changed_at, change_id) > applied
