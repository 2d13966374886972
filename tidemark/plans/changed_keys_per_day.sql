-- Distinct changed keys per source and calendar day.
SELECT 'POLICIES' AS table_source, CAST(changed_at AS DATE) AS day, count(DISTINCT policy_id) AS changed_keys
FROM policies WHERE changed_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'POLICY_COVERS', CAST(changed_at AS DATE), count(DISTINCT cover_id)
FROM policy_covers WHERE changed_at IS NOT NULL GROUP BY 2
