-- Orders, cancellations and order value per UTC month of the order date.
WITH o AS (SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date, status FROM shop_orders),
t AS (SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY order_id)
SELECT date_trunc('month', o.order_date) AS month, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE o.status = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(COALESCE(SUM(t.order_total), 0) AS DECIMAL(38,2)) AS order_value
FROM o LEFT JOIN t USING (order_id) GROUP BY 1 ORDER BY 1
