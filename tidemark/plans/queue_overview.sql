-- Requests per batch, table and status, with the oldest and newest request time.
SELECT batch_name, table_source, status, count(*) AS requests,
       min(requested_at) AS oldest, max(requested_at) AS newest
FROM refresh_queue
GROUP BY batch_name, table_source, status
