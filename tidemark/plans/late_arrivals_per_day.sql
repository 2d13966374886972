-- Per day of changed_at: changes, changes arriving over 15 minutes late, their policies, and the largest lag.
WITH c AS (
    SELECT DISTINCT change_id, policy_id, changed_at, ingested_at FROM policy_changes WHERE changed_at IS NOT NULL
),
l AS (
    SELECT change_id, policy_id, CAST(changed_at AS DATE) AS day,
           epoch_us(ingested_at) - epoch_us(changed_at) AS lag_us
    FROM c
)
SELECT day, count(*) AS changes,
       count(*) FILTER (WHERE lag_us > 900000000) AS late_changes,
       count(DISTINCT CASE WHEN lag_us > 900000000 THEN policy_id END) AS late_policies,
       CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY day
