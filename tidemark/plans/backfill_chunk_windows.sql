-- Successive backfill chunks, each starting where the previous one ended, until 2026-04-16 01:00:00.
WITH RECURSIVE s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control)
    QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
chunks AS (
    SELECT process_name, 1 AS chunk_no, last_success_run AS m, chunk_days AS c
    FROM s WHERE chunk_days > 0 AND last_success_run < TIMESTAMP '2026-04-16 01:00:00'
    UNION ALL
    SELECT process_name, chunk_no + 1, least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00'), c
    FROM chunks WHERE least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00') < TIMESTAMP '2026-04-16 01:00:00'
)
SELECT process_name, chunk_no, m - INTERVAL 15 MINUTE AS extract_from,
       least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00') AS extract_to
FROM chunks
