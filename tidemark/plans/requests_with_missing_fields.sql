-- Raw requests kept out of the queue, with the NULL fields that reject them.
WITH r AS (
    SELECT request_id, batch_name, record_id,
           upper(regexp_replace(table_source, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g')) AS table_source
    FROM refresh_requests
)
SELECT request_id,
       concat_ws(',',
                 CASE WHEN table_source IS NULL THEN 'table_source' END,
                 CASE WHEN record_id IS NULL THEN 'record_id' END,
                 CASE WHEN batch_name IS NULL THEN 'batch_name' END) AS reason
FROM r
WHERE table_source IS NULL OR record_id IS NULL OR batch_name IS NULL
