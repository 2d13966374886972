-- Changed keys of four sources as text, window [mark, 2026-04-16 01:00:00) with no overlap.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s),
k AS (
    SELECT 'POLICIES' AS table_source, CAST(policy_id AS VARCHAR) AS record_id
    FROM policies, win WHERE changed_at >= lo AND changed_at < hi AND policy_id IS NOT NULL
    UNION
    SELECT 'POLICY_COVERS', CAST(cover_id AS VARCHAR)
    FROM policy_covers, win WHERE changed_at >= lo AND changed_at < hi AND cover_id IS NOT NULL
    UNION
    SELECT 'PRODUCTS', sku
    FROM products, win WHERE changed_at >= lo AND changed_at < hi AND sku IS NOT NULL
    UNION
    SELECT 'FX_RATES', strftime(rate_day, '%Y-%m-%d %H:%M:%S')
    FROM fx_rates, win WHERE changed_at >= lo AND changed_at < hi AND rate_day IS NOT NULL
)
SELECT table_source, record_id, TIMESTAMP '2026-04-16 01:00:00' AS extracted_at FROM k
