-- Units per product name for orders placed in the ninety days before the report instant, no upper bound.
WITH o AS (SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date FROM shop_orders)
SELECT p.name, CAST(SUM(i.quantity) AS BIGINT) AS qty_sold
FROM shop_order_items i JOIN o USING (order_id) JOIN shop_products p USING (product_id)
WHERE o.order_date >= TIMESTAMP '2026-09-15 12:00:00' - INTERVAL 90 DAY
GROUP BY p.name ORDER BY qty_sold DESC, p.name
