-- The nightly delta of POLICIES and POLICY_COVERS: window changes plus existing pending requests.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s),
k AS (
    SELECT 'POLICIES' AS table_source, policy_id AS record_id
    FROM policies, win WHERE changed_at >= lo AND changed_at < hi AND policy_id IS NOT NULL
    UNION
    SELECT 'POLICY_COVERS', cover_id
    FROM policy_covers, win WHERE changed_at >= lo AND changed_at < hi AND cover_id IS NOT NULL
    UNION
    SELECT q.table_source, q.record_id
    FROM refresh_queue q
    WHERE q.status = 'PENDING'
      AND ((q.table_source = 'POLICIES' AND q.batch_name = 'BATCH_POL'
            AND EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = q.record_id))
        OR (q.table_source = 'POLICY_COVERS' AND q.batch_name = 'BATCH_COV'
            AND EXISTS (SELECT 1 FROM policy_covers c WHERE c.cover_id = q.record_id)))
)
SELECT table_source, record_id, TIMESTAMP '2026-04-16 01:00:00' AS extracted_at FROM k
