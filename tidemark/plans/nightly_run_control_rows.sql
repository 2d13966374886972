-- The two control rows the nightly run of POLICY_DELTA appends, under a new run id.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
r AS (SELECT max(run_id) + 1 AS run_id FROM hwm_control)
SELECT 'POLICY_DELTA' AS process_name, r.run_id, 1 AS seq, s.last_success_run, 'IN_PROGRESS' AS process_status,
       s.chunk_days, TIMESTAMP '2026-04-16 01:00:00' AS target_run, TIMESTAMP '2026-04-16 01:00:00' AS updated_at,
       'svc_loader' AS updated_by
FROM s, r
UNION ALL
SELECT 'POLICY_DELTA', r.run_id, 2, TIMESTAMP '2026-04-16 01:00:00', 'COMPLETED', s.chunk_days,
       TIMESTAMP '2026-04-16 01:00:00', TIMESTAMP '2026-04-16 01:00:00', 'svc_loader'
FROM s, r
