-- The five greatest order ids.
SELECT DISTINCT order_id, status FROM shop_orders ORDER BY order_id DESC LIMIT 5
