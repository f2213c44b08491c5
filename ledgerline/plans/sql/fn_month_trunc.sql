-- Order dates with their UTC month.
SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date, date_trunc('month', timezone('UTC', order_date)) AS month FROM shop_orders
