-- Orders by id.
SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date FROM shop_orders ORDER BY order_id
