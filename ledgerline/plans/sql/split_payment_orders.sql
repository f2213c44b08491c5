-- Orders paid in two or more payments.
WITH p AS (SELECT DISTINCT * FROM shop_payments)
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS paid_total,
       MIN(timezone('UTC', paid_at)) AS first_paid_at, MAX(timezone('UTC', paid_at)) AS last_paid_at,
       CAST(COUNT(DISTINCT method) AS BIGINT) AS methods
FROM p WHERE order_id IN (SELECT order_id FROM shop_orders)
GROUP BY order_id HAVING COUNT(*) >= 2
