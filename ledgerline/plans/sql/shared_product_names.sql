-- Product names carried by two or more products.
SELECT name, CAST(COUNT(*) AS BIGINT) AS products, MIN(product_id) AS lowest_product_id,
       MIN(base_price) AS min_price, MAX(base_price) AS max_price
FROM shop_products GROUP BY name HAVING COUNT(*) >= 2
