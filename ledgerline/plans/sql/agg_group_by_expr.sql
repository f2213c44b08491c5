-- Revenue per UTC month of payment.
SELECT date_trunc('month', timezone('UTC', paid_at)) AS month, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1
