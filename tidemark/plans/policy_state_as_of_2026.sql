-- Every policy's newest version among the changes that arrived before 2026-01-01.
SELECT change_id, policy_id, premium, contract_date, agent_id, product_code, status, changed_at, ingested_at
FROM (SELECT DISTINCT * FROM policy_changes
      WHERE ingested_at < TIMESTAMP '2026-01-01 00:00:00' AND changed_at IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, change_id DESC) = 1
