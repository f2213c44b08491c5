-- Customers created per UTC month and how many of them ever ordered.
SELECT date_trunc('month', timezone('UTC', created_at)) AS month, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM shop_orders)) AS BIGINT) AS ordered
FROM (SELECT DISTINCT customer_id, created_at FROM shop_customers) GROUP BY 1 ORDER BY 1
