-- Pending requests of both routes whose key exists in the source.
SELECT DISTINCT q.table_source, q.record_id
FROM refresh_queue q
WHERE q.status = 'PENDING'
  AND ((q.table_source = 'POLICIES' AND q.batch_name = 'BATCH_POL'
        AND EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = q.record_id))
    OR (q.table_source = 'POLICY_COVERS' AND q.batch_name = 'BATCH_COV'
        AND EXISTS (SELECT 1 FROM policy_covers c WHERE c.cover_id = q.record_id)))
