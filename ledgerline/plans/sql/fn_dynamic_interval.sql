-- Orders in the ninety days before the report instant, with a due date sixty days on.
SELECT DISTINCT order_id, timezone('UTC', order_date) + INTERVAL 60 DAY AS due_at FROM shop_orders
WHERE timezone('UTC', order_date) >= TIMESTAMP '2026-09-15 12:00:00' - INTERVAL 90 DAY
