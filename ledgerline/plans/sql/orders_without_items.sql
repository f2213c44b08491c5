-- Orders with no lines.
SELECT DISTINCT order_id, customer_id, timezone('UTC', order_date) AS order_date, status FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM shop_order_items WHERE order_id IS NOT NULL)
