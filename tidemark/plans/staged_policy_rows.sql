-- Current policy rows of the staged POLICIES delta.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s),
k AS (
    SELECT policy_id FROM policies, win WHERE changed_at >= lo AND changed_at < hi
    UNION
    SELECT q.record_id FROM refresh_queue q
    WHERE q.status = 'PENDING' AND q.table_source = 'POLICIES' AND q.batch_name = 'BATCH_POL'
)
SELECT p.policy_id, p.premium, p.contract_date, p.agent_id, p.product_code, p.status
FROM policies p WHERE p.policy_id IN (SELECT policy_id FROM k)
