-- Revenue and payments per UTC month over distinct payments.
SELECT date_trunc('month', timezone('UTC', paid_at)) AS month, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS payments
FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1
