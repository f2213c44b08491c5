-- The newest order, found through a one-row subquery.
SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date, status FROM shop_orders
WHERE order_id = (SELECT order_id FROM shop_orders ORDER BY order_date DESC, order_id DESC LIMIT 1)
