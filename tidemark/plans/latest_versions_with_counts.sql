-- Every policy's newest dated version over the whole feed, with its number of distinct changes.
WITH c AS (SELECT DISTINCT * FROM policy_changes),
n AS (SELECT policy_id, count(DISTINCT change_id) AS versions FROM c GROUP BY policy_id),
l AS (
    SELECT * FROM c WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT l.change_id, l.policy_id, l.premium, l.contract_date, l.agent_id, l.product_code, l.status,
       l.changed_at, l.ingested_at, n.versions
FROM l JOIN n USING (policy_id)
