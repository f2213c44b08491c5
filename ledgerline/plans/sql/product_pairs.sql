-- Product pairs bought together on at least three orders.
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items)
SELECT a.product_id AS product_a, b2.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders
FROM b a JOIN b b2 ON a.order_id = b2.order_id AND a.product_id < b2.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
