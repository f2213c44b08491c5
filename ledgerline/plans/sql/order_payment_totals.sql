-- Payments and total paid per order id in the payments table.
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS paid_total,
       MIN(timezone('UTC', paid_at)) AS first_paid_at, MAX(timezone('UTC', paid_at)) AS last_paid_at
FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id
