-- Each process's next extraction window at 2026-04-16 01:00:00 with a 15-minute overlap.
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
)
SELECT process_name, chunk_days,
       CASE WHEN upper_bound > last_success_run THEN last_success_run - INTERVAL 15 MINUTE END AS extract_from,
       CASE WHEN upper_bound > last_success_run THEN upper_bound END AS extract_to,
       CASE WHEN upper_bound > last_success_run THEN NULL ELSE -20008 END AS error_code
FROM w
