-- Per waiting process and day: latest prerequisite, trigger and job finishes, and the decision.
WITH d AS (
    SELECT waiting_process, CAST(finished_at AS DATE) AS day,
           max(CASE WHEN finished_process = 'LEDGER_HOURLY_FEED' THEN finished_at END) AS last_prerequisite,
           max(CASE WHEN finished_process = 'CORE_POLICY_SYNC' THEN finished_at END) AS last_trigger,
           max(CASE WHEN finished_process = 'REPORT_BUILD' THEN finished_at END) AS last_job
    FROM dependency_log
    WHERE finished_at >= TIMESTAMP '2025-12-17 00:00:00' AND finished_at < TIMESTAMP '2026-04-16 00:00:00'
    GROUP BY 1, 2
)
SELECT waiting_process, day,
       CASE WHEN last_prerequisite IS NOT NULL AND last_trigger IS NOT NULL
                 AND (last_job IS NULL OR last_job < last_trigger) THEN 'T' ELSE 'N' END AS should_run,
       last_prerequisite, last_trigger, last_job
FROM d
