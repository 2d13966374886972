-- The change feed with each change once.
SELECT DISTINCT change_id, policy_id, premium, contract_date, agent_id, product_code, status, changed_at, ingested_at
FROM policy_changes
