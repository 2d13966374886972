-- Per day of changed_at: distinct changes and distinct policies of the change feed.
SELECT CAST(changed_at AS DATE) AS day, count(DISTINCT change_id) AS versions, count(DISTINCT policy_id) AS policies
FROM policy_changes WHERE changed_at IS NOT NULL GROUP BY 1
