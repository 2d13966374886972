-- Standalone staging reset per process: refused while a run is open.
SELECT process_name,
       CASE WHEN process_status = 'IN_PROGRESS' THEN 'REFUSED' ELSE 'RESET' END AS outcome,
       CASE WHEN process_status = 'IN_PROGRESS' THEN -20010 END AS error_code
FROM (SELECT DISTINCT * FROM hwm_control)
QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
