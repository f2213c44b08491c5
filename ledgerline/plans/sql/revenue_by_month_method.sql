-- Payments and cash per UTC month and method text as stored.
SELECT date_trunc('month', timezone('UTC', paid_at)) AS month, method,
       CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1, 2
