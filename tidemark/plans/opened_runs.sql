-- The control rows that open a run for every process at 2026-04-16 01:00:00, user svc_loader.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control)
    QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
w AS (
    SELECT *,
           CASE WHEN chunk_days = 0 THEN TIMESTAMP '2026-04-16 01:00:00'
                WHEN chunk_days > 0 THEN least(last_success_run + to_days(chunk_days), TIMESTAMP '2026-04-16 01:00:00')
                WHEN chunk_days = -1 THEN last_success_run + INTERVAL 1 SECOND END AS upper_bound
    FROM s
),
v AS (SELECT *, coalesce(upper_bound > last_success_run, false) AS ok FROM w)
SELECT process_name, last_success_run,
       CASE WHEN ok THEN 'IN_PROGRESS' ELSE process_status END AS process_status,
       chunk_days,
       CASE WHEN ok THEN upper_bound ELSE target_run END AS target_run,
       CASE WHEN ok THEN TIMESTAMP '2026-04-16 01:00:00' ELSE updated_at END AS updated_at,
       CASE WHEN ok THEN 'svc_loader' ELSE updated_by END AS updated_by,
       ok AND process_status IS DISTINCT FROM 'COMPLETED' AS warning,
       CASE WHEN ok THEN NULL ELSE -20008 END AS error_code
FROM v
