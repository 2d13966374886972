-- Policies and premium per product and status at the end of every month.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM range(DATE '2020-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) r(m)
),
newest AS (
    SELECT m.month, c.policy_id, arg_max(c, (c.changed_at, c.change_id)) AS state
    FROM months m JOIN policy_changes c ON c.changed_at < m.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT last_day(month) AS month_end, state.product_code AS product_code, state.status AS status, count(*) AS policies,
       sum(state.premium) AS premium_total
FROM newest GROUP BY ALL
