-- Products as appended.
SELECT sku AS product_sku, name AS product_name FROM products
