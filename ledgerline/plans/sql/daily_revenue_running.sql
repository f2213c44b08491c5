-- Payments and cash per UTC day with the running total to date.
WITH d AS (SELECT CAST(timezone('UTC', paid_at) AS DATE) AS day, COUNT(*) AS payments, SUM(amount) AS revenue
           FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1)
SELECT day, CAST(payments AS BIGINT) AS payments, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY day) AS DECIMAL(38,2)) AS running_revenue
FROM d ORDER BY day
