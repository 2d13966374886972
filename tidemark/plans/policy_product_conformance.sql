-- Per policy: does its product code name a product exactly, only after trimming and upper-casing, or not at all.
SELECT p.policy_id, p.product_code,
       CASE WHEN p.product_code IS NULL THEN 'NULL'
            WHEN EXISTS (SELECT 1 FROM products r WHERE r.sku = p.product_code) THEN 'EXACT'
            WHEN EXISTS (SELECT 1 FROM products r
                         WHERE upper(regexp_replace(r.sku, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'))
                             = upper(regexp_replace(p.product_code, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'))) THEN 'FOLDED'
            ELSE 'UNKNOWN' END AS conformance
FROM policies p
