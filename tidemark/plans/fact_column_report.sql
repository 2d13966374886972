-- Column report of policy_fact: declared types, keys and indexes with statistics from the data.
WITH s AS (
SELECT 'policy_fact' AS table_name, 'policy_id' AS column_name, count(*) AS num_rows,
       count(*) - count(policy_id) AS num_nulls, count(DISTINCT policy_id) AS num_distinct
FROM policy_fact
UNION ALL
SELECT 'policy_fact' AS table_name, 'premium' AS column_name, count(*) AS num_rows,
       count(*) - count(premium) AS num_nulls, count(DISTINCT premium) AS num_distinct
FROM policy_fact
UNION ALL
SELECT 'policy_fact' AS table_name, 'contract_date' AS column_name, count(*) AS num_rows,
       count(*) - count(contract_date) AS num_nulls, count(DISTINCT contract_date) AS num_distinct
FROM policy_fact
UNION ALL
SELECT 'policy_fact' AS table_name, 'agent_id' AS column_name, count(*) AS num_rows,
       count(*) - count(agent_id) AS num_nulls, count(DISTINCT agent_id) AS num_distinct
FROM policy_fact
UNION ALL
SELECT 'policy_fact' AS table_name, 'product_code' AS column_name, count(*) AS num_rows,
       count(*) - count(product_code) AS num_nulls, count(DISTINCT product_code) AS num_distinct
FROM policy_fact
UNION ALL
SELECT 'policy_fact' AS table_name, 'status' AS column_name, count(*) AS num_rows,
       count(*) - count(status) AS num_nulls, count(DISTINCT status) AS num_distinct
FROM policy_fact
UNION ALL
SELECT 'policy_fact' AS table_name, 'inserted_at' AS column_name, count(*) AS num_rows,
       count(*) - count(inserted_at) AS num_nulls, count(DISTINCT inserted_at) AS num_distinct
FROM policy_fact
UNION ALL
SELECT 'policy_fact' AS table_name, 'updated_at' AS column_name, count(*) AS num_rows,
       count(*) - count(updated_at) AS num_nulls, count(DISTINCT updated_at) AS num_distinct
FROM policy_fact
),
cat(column_name, data_type, id, pk, index_pos, nullable) AS (
  VALUES
    ('policy_id', 'bigint', 1, 1, NULL, 'N'),
    ('premium', 'decimal(18,2)', 2, NULL, NULL, 'Y'),
    ('contract_date', 'timestamp_ntz', 3, NULL, NULL, 'Y'),
    ('agent_id', 'bigint', 4, NULL, '1, 2', 'Y'),
    ('product_code', 'string', 5, NULL, '1', 'Y'),
    ('status', 'string', 6, NULL, '2', 'Y'),
    ('inserted_at', 'timestamp_ntz', 7, NULL, NULL, 'N'),
    ('updated_at', 'timestamp_ntz', 8, NULL, NULL, 'Y')
)
SELECT c.column_name, c.data_type, c.id, c.pk, c.index_pos, c.nullable, s.num_distinct, s.num_nulls,
       CASE WHEN s.num_distinct > 0 THEN 1.0 / s.num_distinct END AS density,
       CASE WHEN s.num_distinct = 0 THEN 'NONE' WHEN s.num_distinct <= 254 THEN 'FREQUENCY' ELSE 'HEIGHT BALANCED' END AS histogram,
       'NO' AS virtual_column
FROM cat c JOIN s ON s.column_name = c.column_name
