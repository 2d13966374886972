-- The nightly gate's answer for 2026-04-15.
WITH d AS (
    SELECT max(CASE WHEN finished_process = 'LEDGER_HOURLY_FEED' THEN finished_at END) AS p,
           max(CASE WHEN finished_process = 'CORE_POLICY_SYNC' THEN finished_at END) AS g,
           max(CASE WHEN finished_process = 'REPORT_BUILD' THEN finished_at END) AS x,
           count(*) AS n
    FROM dependency_log
    WHERE waiting_process = 'NIGHTLY_GATE'
      AND finished_at >= TIMESTAMP '2026-04-15 00:00:00' AND finished_at < TIMESTAMP '2026-04-16 00:00:00'
)
SELECT CASE WHEN p IS NOT NULL AND g IS NOT NULL AND (x IS NULL OR x < g) THEN 'T' ELSE 'N' END AS answer
FROM d
