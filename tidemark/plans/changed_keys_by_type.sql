-- Changed keys of four sources in number, text and date columns, never converted.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s),
k AS (
    SELECT 'POLICIES' AS table_source, policy_id AS number_key, CAST(NULL AS VARCHAR) AS text_key, CAST(NULL AS TIMESTAMP) AS date_key
    FROM policies, win WHERE changed_at >= lo AND changed_at < hi AND policy_id IS NOT NULL
    UNION
    SELECT 'POLICY_COVERS', cover_id, NULL, NULL
    FROM policy_covers, win WHERE changed_at >= lo AND changed_at < hi AND cover_id IS NOT NULL
    UNION
    SELECT 'PRODUCTS', NULL, sku, NULL
    FROM products, win WHERE changed_at >= lo AND changed_at < hi AND sku IS NOT NULL
    UNION
    SELECT 'FX_RATES', NULL, NULL, rate_day
    FROM fx_rates, win WHERE changed_at >= lo AND changed_at < hi AND rate_day IS NOT NULL
)
SELECT *, TIMESTAMP '2026-04-16 01:00:00' AS extracted_at FROM k
