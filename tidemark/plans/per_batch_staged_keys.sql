-- Staged keys of BATCH_POL and BATCH_COV, each with its own mark.
WITH sp AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'BATCH_POL')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
sc AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'BATCH_COV')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
k AS (
    SELECT 'BATCH_POL' AS batch_name, p.policy_id AS record_id FROM policies p, sp
    WHERE p.changed_at >= sp.last_success_run - INTERVAL 15 MINUTE AND p.changed_at < TIMESTAMP '2026-04-16 01:00:00' AND p.policy_id IS NOT NULL
    UNION
    SELECT 'BATCH_POL', q.record_id FROM refresh_queue q
    WHERE q.status = 'PENDING' AND q.batch_name = 'BATCH_POL' AND q.table_source = 'POLICIES'
      AND EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = q.record_id)
    UNION
    SELECT 'BATCH_COV', c.cover_id FROM policy_covers c, sc
    WHERE c.changed_at >= sc.last_success_run - INTERVAL 15 MINUTE AND c.changed_at < TIMESTAMP '2026-04-16 01:00:00' AND c.cover_id IS NOT NULL
    UNION
    SELECT 'BATCH_COV', q.record_id FROM refresh_queue q
    WHERE q.status = 'PENDING' AND q.batch_name = 'BATCH_COV' AND q.table_source = 'POLICY_COVERS'
      AND EXISTS (SELECT 1 FROM policy_covers c WHERE c.cover_id = q.record_id)
)
SELECT batch_name, record_id, TIMESTAMP '2026-04-16 01:00:00' AS extracted_at FROM k
