-- Every policy of the fact with its product's name, its premium in euros and its covers.
WITH covers AS (
    SELECT policy_id, count(*) AS covers, sum(sum_insured) AS sum_insured_total FROM policy_covers GROUP BY policy_id
)
SELECT f.policy_id, f.contract_date, f.product_code, p.name AS product_name, f.premium, r.rate_day, r.eur_rate,
       CAST(f.premium AS DOUBLE) / nullif(CAST(r.eur_rate AS DOUBLE), 0) AS premium_eur,
       coalesce(c.covers, 0) AS covers, c.sum_insured_total
FROM policy_fact f
LEFT JOIN products p ON p.sku = f.product_code
ASOF LEFT JOIN fx_rates r ON f.contract_date >= r.rate_day
LEFT JOIN covers c ON c.policy_id = f.policy_id
