-- Revenue per month since six months before the report instant.
SELECT date_trunc('month', timezone('UTC', paid_at)) AS month, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_payments)
WHERE timezone('UTC', paid_at) >= TIMESTAMP '2026-09-15 12:00:00' - INTERVAL 6 MONTH GROUP BY 1
