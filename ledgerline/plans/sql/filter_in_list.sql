-- Open orders.
SELECT DISTINCT order_id, status FROM shop_orders WHERE status IN ('PENDING', 'IN_PRODUCTION')
