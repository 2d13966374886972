-- The control rows that close every open run at 2026-04-16 01:00:00, user svc_loader.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control)
    QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
v AS (SELECT *, process_status = 'IN_PROGRESS' AND target_run IS NOT NULL AS ok FROM s)
SELECT process_name,
       CASE WHEN ok THEN target_run ELSE last_success_run END AS last_success_run,
       CASE WHEN ok THEN 'COMPLETED' ELSE process_status END AS process_status,
       chunk_days, target_run,
       CASE WHEN ok THEN TIMESTAMP '2026-04-16 01:00:00' ELSE updated_at END AS updated_at,
       CASE WHEN ok THEN 'svc_loader' ELSE updated_by END AS updated_by,
       CASE WHEN ok THEN NULL ELSE -20003 END AS error_code
FROM v
