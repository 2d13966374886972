-- One line per (process_name, run_id) of the control history.
WITH h AS (SELECT DISTINCT * FROM hwm_control),
last_row AS (
    SELECT * FROM h
    QUALIFY row_number() OVER (PARTITION BY process_name, run_id ORDER BY updated_at DESC, seq DESC) = 1
),
spans AS (
    SELECT process_name, run_id,
           min(CASE WHEN process_status = 'IN_PROGRESS' THEN updated_at END) AS opened_at,
           max(CASE WHEN process_status = 'COMPLETED' THEN updated_at END) AS closed_at
    FROM h GROUP BY process_name, run_id
)
SELECT s.process_name, s.run_id, s.opened_at, s.closed_at,
       l.process_status AS final_status, l.target_run, l.last_success_run AS mark_after
FROM spans s JOIN last_row l USING (process_name, run_id)
