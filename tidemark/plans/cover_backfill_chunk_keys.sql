-- Changed cover keys per chunk of COVERS_BACKFILL, by a range join of covers to chunks.
WITH RECURSIVE s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control)
    QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
chunks AS (
    SELECT 1 AS chunk_no, last_success_run AS m, chunk_days AS c
    FROM s WHERE process_name = 'COVERS_BACKFILL' AND last_success_run < TIMESTAMP '2026-04-16 01:00:00'
    UNION ALL
    SELECT chunk_no + 1, least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00'), c
    FROM chunks WHERE least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00') < TIMESTAMP '2026-04-16 01:00:00'
),
w AS (
    SELECT chunk_no, m - INTERVAL 15 MINUTE AS lo, least(m + to_days(c), TIMESTAMP '2026-04-16 01:00:00') AS hi
    FROM chunks
)
SELECT DISTINCT w.chunk_no, p.cover_id, w.hi AS extracted_at
FROM w JOIN policy_covers p ON p.changed_at >= w.lo AND p.changed_at < w.hi
WHERE p.cover_id IS NOT NULL
