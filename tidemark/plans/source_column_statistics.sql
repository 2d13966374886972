-- Exact column statistics of policies and policy_covers.
WITH s AS (
SELECT 'policies' AS table_name, 'policy_id' AS column_name, count(*) AS num_rows,
       count(*) - count(policy_id) AS num_nulls, count(DISTINCT policy_id) AS num_distinct
FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'premium' AS column_name, count(*) AS num_rows,
       count(*) - count(premium) AS num_nulls, count(DISTINCT premium) AS num_distinct
FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'contract_date' AS column_name, count(*) AS num_rows,
       count(*) - count(contract_date) AS num_nulls, count(DISTINCT contract_date) AS num_distinct
FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'agent_id' AS column_name, count(*) AS num_rows,
       count(*) - count(agent_id) AS num_nulls, count(DISTINCT agent_id) AS num_distinct
FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'product_code' AS column_name, count(*) AS num_rows,
       count(*) - count(product_code) AS num_nulls, count(DISTINCT product_code) AS num_distinct
FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'status' AS column_name, count(*) AS num_rows,
       count(*) - count(status) AS num_nulls, count(DISTINCT status) AS num_distinct
FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'changed_at' AS column_name, count(*) AS num_rows,
       count(*) - count(changed_at) AS num_nulls, count(DISTINCT changed_at) AS num_distinct
FROM policies
UNION ALL
SELECT 'policy_covers' AS table_name, 'cover_id' AS column_name, count(*) AS num_rows,
       count(*) - count(cover_id) AS num_nulls, count(DISTINCT cover_id) AS num_distinct
FROM policy_covers
UNION ALL
SELECT 'policy_covers' AS table_name, 'policy_id' AS column_name, count(*) AS num_rows,
       count(*) - count(policy_id) AS num_nulls, count(DISTINCT policy_id) AS num_distinct
FROM policy_covers
UNION ALL
SELECT 'policy_covers' AS table_name, 'cover_code' AS column_name, count(*) AS num_rows,
       count(*) - count(cover_code) AS num_nulls, count(DISTINCT cover_code) AS num_distinct
FROM policy_covers
UNION ALL
SELECT 'policy_covers' AS table_name, 'sum_insured' AS column_name, count(*) AS num_rows,
       count(*) - count(sum_insured) AS num_nulls, count(DISTINCT sum_insured) AS num_distinct
FROM policy_covers
UNION ALL
SELECT 'policy_covers' AS table_name, 'changed_at' AS column_name, count(*) AS num_rows,
       count(*) - count(changed_at) AS num_nulls, count(DISTINCT changed_at) AS num_distinct
FROM policy_covers
)
SELECT table_name, column_name, num_rows, num_nulls, num_distinct,
       CASE WHEN num_distinct > 0 THEN 1.0 / num_distinct END AS density,
       CASE WHEN num_distinct = 0 THEN 'NONE' WHEN num_distinct <= 254 THEN 'FREQUENCY' ELSE 'HEIGHT BALANCED' END AS histogram
FROM s
