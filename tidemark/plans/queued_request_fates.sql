-- What the next nightly run does with each queue entry.
SELECT q.table_source, q.record_id, q.batch_name, q.status,
       CASE WHEN q.status <> 'PENDING' THEN 'CLOSED'
            WHEN NOT ((q.table_source = 'POLICIES' AND q.batch_name = 'BATCH_POL')
                   OR (q.table_source = 'POLICY_COVERS' AND q.batch_name = 'BATCH_COV')) THEN 'STRANDED'
            WHEN (q.table_source = 'POLICIES' AND EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = q.record_id))
              OR (q.table_source = 'POLICY_COVERS' AND EXISTS (SELECT 1 FROM policy_covers c WHERE c.cover_id = q.record_id))
                 THEN 'LOADED'
            ELSE 'MISSING_KEY' END AS outcome
FROM refresh_queue q
