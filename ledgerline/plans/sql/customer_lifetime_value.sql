-- Per ordering customer: first and last order, orders, lines, units, value ordered and cash paid.
WITH o AS (SELECT DISTINCT order_id, customer_id, timezone('UTC', order_date) AS order_date FROM shop_orders),
p AS (SELECT DISTINCT * FROM shop_payments),
t AS (SELECT order_id, COUNT(*) AS lines, SUM(quantity) AS units, SUM(quantity * unit_price) AS order_total
      FROM shop_order_items GROUP BY order_id),
pt AS (SELECT order_id, SUM(amount) AS paid_total FROM p GROUP BY order_id)
SELECT o.customer_id, MIN(o.order_date) AS first_order_at, MAX(o.order_date) AS last_order_at,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(COALESCE(SUM(t.lines), 0) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(t.units), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(t.order_total), 0) AS DECIMAL(38,2)) AS order_value,
       CAST(COALESCE(SUM(pt.paid_total), 0) AS DECIMAL(38,2)) AS paid
FROM o LEFT JOIN t USING (order_id) LEFT JOIN pt USING (order_id) GROUP BY o.customer_id
