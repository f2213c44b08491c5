-- The newest order overall, moved into production.
SELECT order_id, timezone('UTC', order_date) AS order_date, status AS old_status, 'IN_PRODUCTION' AS new_status
FROM (SELECT DISTINCT * FROM shop_orders) ORDER BY order_date DESC, order_id DESC LIMIT 1
