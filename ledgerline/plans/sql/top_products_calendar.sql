-- Units per product name for orders placed last month and this month up to 00:00 on its last day.
WITH o AS (SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date FROM shop_orders)
SELECT p.name, CAST(SUM(i.quantity) AS BIGINT) AS qty_sold
FROM shop_order_items i JOIN o USING (order_id) JOIN shop_products p USING (product_id)
WHERE o.order_date BETWEEN date_trunc('month', TIMESTAMP '2026-09-15 12:00:00') - INTERVAL 1 MONTH
                       AND date_trunc('month', TIMESTAMP '2026-09-15 12:00:00') + INTERVAL 1 MONTH - INTERVAL 1 DAY
GROUP BY p.name ORDER BY qty_sold DESC, p.name
