-- Orders from last month's start to 00:00 on this month's last day.
SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date FROM shop_orders
WHERE timezone('UTC', order_date) BETWEEN date_trunc('month', TIMESTAMP '2026-09-15 12:00:00') - INTERVAL 1 MONTH
  AND date_trunc('month', TIMESTAMP '2026-09-15 12:00:00') + INTERVAL 1 MONTH - INTERVAL 1 DAY
