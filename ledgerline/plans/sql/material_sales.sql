-- Products sold, lines, units, sales and orders per material text as stored.
SELECT p.material, CAST(COUNT(DISTINCT i.product_id) AS BIGINT) AS products, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(i.quantity) AS BIGINT) AS units, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS sales,
       CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS orders
FROM shop_order_items i JOIN shop_products p USING (product_id) GROUP BY p.material
