-- The queue after adding raw requests at 2026-04-16 01:00:00 as svc_refresh.
WITH r AS (
    SELECT request_id, batch_name,
           upper(regexp_replace(table_source, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g')) AS table_source,
           record_id,
           coalesce(requested_by, 'svc_refresh') AS requested_by,
           coalesce(requested_at, TIMESTAMP '2026-04-16 01:00:00') AS requested_at
    FROM refresh_requests
),
v AS (
    SELECT * FROM r
    WHERE table_source IS NOT NULL AND record_id IS NOT NULL AND batch_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_source, record_id ORDER BY requested_at, request_id) = 1
),
j AS (
    SELECT q.*, v.batch_name AS v_batch, v.table_source AS v_table, v.record_id AS v_record,
           v.requested_by AS v_by, v.requested_at AS v_at,
           v.record_id IS NOT NULL AND (q.record_id IS NULL OR q.status <> 'PENDING') AS take_request
    FROM refresh_queue q
    FULL OUTER JOIN v ON q.table_source = v.table_source AND q.record_id = v.record_id
)
SELECT CASE WHEN take_request THEN v_batch ELSE batch_name END AS batch_name,
       coalesce(table_source, v_table) AS table_source,
       coalesce(record_id, v_record) AS record_id,
       CASE WHEN take_request THEN 'PENDING' ELSE status END AS status,
       CASE WHEN take_request THEN v_by ELSE requested_by END AS requested_by,
       CASE WHEN take_request THEN v_at ELSE requested_at END AS requested_at
FROM j
