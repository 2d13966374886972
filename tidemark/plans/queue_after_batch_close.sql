-- The queue after BATCH_POL and BATCH_COV closed their PENDING requests.
SELECT batch_name, table_source, record_id,
       CASE WHEN status = 'PENDING' AND batch_name IN ('BATCH_POL', 'BATCH_COV') THEN 'COMPLETED' ELSE status END AS status,
       requested_by, requested_at
FROM refresh_queue
