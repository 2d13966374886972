-- The load logs of three single-target calls: products, orders, and an unknown name.
SELECT 1 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'N/A' AS target_table, 'INFO' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Proces zasilania rozpoczęty.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 1 AS call
UNION ALL
SELECT 2 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'TARGET_PRODUCTS' AS target_table, 'SUCCESS' AS status, (SELECT count(*) FROM products) AS rows_affected, NULL AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 1 AS call
UNION ALL
SELECT 3 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'N/A' AS target_table, 'INFO' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Proces zasilania zakończony.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 1 AS call
UNION ALL
SELECT 4 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'N/A' AS target_table, 'INFO' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Proces zasilania rozpoczęty.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 2 AS call
UNION ALL
SELECT 5 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'TARGET_ORDERS' AS target_table, 'SUCCESS' AS status, (SELECT count(*) FROM policy_applications) AS rows_affected, NULL AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 2 AS call
UNION ALL
SELECT 6 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'N/A' AS target_table, 'INFO' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Proces zasilania zakończony.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 2 AS call
UNION ALL
SELECT 7 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'N/A' AS target_table, 'INFO' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Proces zasilania rozpoczęty.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 3 AS call
UNION ALL
SELECT 8 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, ' target_customers' AS target_table, 'FAILURE' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Nie zdefiniowano procedury zasilającej dla podanej tabeli.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 3 AS call
UNION ALL
SELECT 9 AS seq, CAST(20260416010000000000 AS DECIMAL(20,0)) AS run_id, 'N/A' AS target_table, 'INFO' AS status, CAST(NULL AS BIGINT) AS rows_affected, 'Proces zasilania zakończony.' AS error_message, TIMESTAMP '2026-04-16 01:00:00' AS log_timestamp, 3 AS call
