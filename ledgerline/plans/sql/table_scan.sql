-- Orders as stored.
SELECT order_id, customer_id, timezone('UTC', order_date) AS order_date, status, notes FROM shop_orders
