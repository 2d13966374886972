-- Every version of every policy with the period in which it held.
WITH counted AS (
    SELECT DISTINCT * FROM policy_changes WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id, changed_at ORDER BY change_id DESC) = 1
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY policy_id ORDER BY changed_at) AS valid_to FROM counted
)
SELECT policy_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current, change_id, premium,
       contract_date, agent_id, product_code, status
FROM periods
