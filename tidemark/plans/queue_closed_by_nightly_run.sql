-- The refresh queue after the nightly run closed the PENDING BATCH_POL requests for POLICIES it read.
SELECT batch_name, table_source, record_id,
       CASE WHEN status = 'PENDING' AND batch_name = 'BATCH_POL' AND table_source = 'POLICIES'
            THEN 'COMPLETED' ELSE status END AS status,
       requested_by, requested_at
FROM refresh_queue
