-- Violations per declared rule of hwm_control and refresh_queue.
SELECT 'hwm_control' AS table_name, 'key' AS rule_kind, 'process_name,run_id,seq' AS column_list, (SELECT count(*) FROM (SELECT process_name, run_id, seq FROM hwm_control WHERE process_name IS NOT NULL AND run_id IS NOT NULL AND seq IS NOT NULL GROUP BY process_name, run_id, seq HAVING count(*) > 1)) AS violations FROM (SELECT 1)
UNION ALL
SELECT 'hwm_control' AS table_name, 'not_null' AS rule_kind, 'process_name' AS column_list, count(*) FILTER (WHERE process_name IS NULL) AS violations FROM hwm_control
UNION ALL
SELECT 'hwm_control' AS table_name, 'not_null' AS rule_kind, 'last_success_run' AS column_list, count(*) FILTER (WHERE last_success_run IS NULL) AS violations FROM hwm_control
UNION ALL
SELECT 'hwm_control' AS table_name, 'not_null' AS rule_kind, 'process_status' AS column_list, count(*) FILTER (WHERE process_status IS NULL) AS violations FROM hwm_control
UNION ALL
SELECT 'hwm_control' AS table_name, 'not_null' AS rule_kind, 'chunk_days' AS column_list, count(*) FILTER (WHERE chunk_days IS NULL) AS violations FROM hwm_control
UNION ALL
SELECT 'hwm_control' AS table_name, 'not_null' AS rule_kind, 'updated_at' AS column_list, count(*) FILTER (WHERE updated_at IS NULL) AS violations FROM hwm_control
UNION ALL
SELECT 'hwm_control' AS table_name, 'not_null' AS rule_kind, 'updated_by' AS column_list, count(*) FILTER (WHERE updated_by IS NULL) AS violations FROM hwm_control
UNION ALL
SELECT 'hwm_control', 'values', 'process_status', count(*) FILTER (WHERE process_status IS NOT NULL AND process_status NOT IN ('COMPLETED', 'IN_PROGRESS', 'FAILED')) FROM hwm_control
UNION ALL
SELECT 'hwm_control', 'range', 'chunk_days', count(*) FILTER (WHERE chunk_days < -1) FROM hwm_control
UNION ALL
SELECT 'hwm_control', 'length', 'process_name', count(*) FILTER (WHERE length(process_name) > 30) FROM hwm_control
UNION ALL
SELECT 'hwm_control', 'length', 'process_status', count(*) FILTER (WHERE length(process_status) > 20) FROM hwm_control
UNION ALL
SELECT 'hwm_control', 'length', 'updated_by', count(*) FILTER (WHERE length(updated_by) > 50) FROM hwm_control
UNION ALL
SELECT 'refresh_queue', 'key', 'table_source,record_id', (SELECT count(*) FROM (SELECT table_source, record_id FROM refresh_queue WHERE table_source IS NOT NULL AND record_id IS NOT NULL GROUP BY table_source, record_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'refresh_queue' AS table_name, 'not_null' AS rule_kind, 'batch_name' AS column_list, count(*) FILTER (WHERE batch_name IS NULL) AS violations FROM refresh_queue
UNION ALL
SELECT 'refresh_queue' AS table_name, 'not_null' AS rule_kind, 'table_source' AS column_list, count(*) FILTER (WHERE table_source IS NULL) AS violations FROM refresh_queue
UNION ALL
SELECT 'refresh_queue' AS table_name, 'not_null' AS rule_kind, 'record_id' AS column_list, count(*) FILTER (WHERE record_id IS NULL) AS violations FROM refresh_queue
UNION ALL
SELECT 'refresh_queue' AS table_name, 'not_null' AS rule_kind, 'status' AS column_list, count(*) FILTER (WHERE status IS NULL) AS violations FROM refresh_queue
UNION ALL
SELECT 'refresh_queue' AS table_name, 'not_null' AS rule_kind, 'requested_by' AS column_list, count(*) FILTER (WHERE requested_by IS NULL) AS violations FROM refresh_queue
UNION ALL
SELECT 'refresh_queue' AS table_name, 'not_null' AS rule_kind, 'requested_at' AS column_list, count(*) FILTER (WHERE requested_at IS NULL) AS violations FROM refresh_queue
UNION ALL
SELECT 'refresh_queue', 'values', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'COMPLETED', 'ERROR')) FROM refresh_queue
UNION ALL
SELECT 'refresh_queue', 'length', 'batch_name', count(*) FILTER (WHERE length(batch_name) > 50) FROM refresh_queue
UNION ALL
SELECT 'refresh_queue', 'length', 'table_source', count(*) FILTER (WHERE length(table_source) > 50) FROM refresh_queue
UNION ALL
SELECT 'refresh_queue', 'length', 'requested_by', count(*) FILTER (WHERE length(requested_by) > 50) FROM refresh_queue
UNION ALL
SELECT 'refresh_queue', 'length', 'status', count(*) FILTER (WHERE length(status) > 20) FROM refresh_queue
