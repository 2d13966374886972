-- The load log of one run of all three targets at 2026-04-16 01:00:00.
SELECT 1 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'N/A' AS target_table, 'INFO' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Proces zasilania rozpoczęty.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp
UNION ALL
SELECT 2 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'TARGET_CUSTOMERS' AS target_table, 'SUCCESS' AS status, (SELECT count(*) FROM policyholders) AS rows_affected, NULL AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp
UNION ALL
SELECT 3 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'TARGET_PRODUCTS' AS target_table, 'SUCCESS' AS status, (SELECT count(*) FROM products) AS rows_affected, NULL AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp
UNION ALL
SELECT 4 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'TARGET_ORDERS' AS target_table, 'SUCCESS' AS status, (SELECT count(*) FROM policy_applications) AS rows_affected, NULL AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp
UNION ALL
SELECT 5 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'N/A' AS target_table, 'INFO' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Proces zasilania zakończony.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp
