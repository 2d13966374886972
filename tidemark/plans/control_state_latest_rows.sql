-- The latest control row per process by (updated_at, run_id, seq).
SELECT process_name, last_success_run, process_status, chunk_days, target_run, updated_at, updated_by, run_id, seq
FROM (SELECT DISTINCT * FROM hwm_control)
QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
