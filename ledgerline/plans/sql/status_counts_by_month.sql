-- Orders per UTC month of the order date and status text as stored.
SELECT date_trunc('month', timezone('UTC', order_date)) AS month, status, CAST(COUNT(*) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id, order_date, status FROM shop_orders) GROUP BY 1, 2
