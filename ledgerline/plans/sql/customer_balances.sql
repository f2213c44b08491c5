-- Per stored customer: orders, open orders, value ordered, amount paid and balance.
WITH c AS (
  SELECT customer_id, arg_min(name, (email IS NULL, email)) AS name,
         arg_min(email, (email IS NULL, email)) AS email
  FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY customer_id),
o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT DISTINCT * FROM shop_payments),
t AS (SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY order_id),
pt AS (SELECT order_id, SUM(amount) AS paid_total FROM p GROUP BY order_id),
per AS (
  SELECT o.customer_id, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE o.status IN ('PENDING', 'IN_PRODUCTION')) AS open_orders,
         SUM(COALESCE(t.order_total, 0)) AS ordered, SUM(COALESCE(pt.paid_total, 0)) AS paid
  FROM o LEFT JOIN t USING (order_id) LEFT JOIN pt USING (order_id) GROUP BY o.customer_id)
SELECT c.customer_id, c.name, c.email,
       CAST(COALESCE(per.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(per.open_orders, 0) AS BIGINT) AS open_orders,
       CAST(COALESCE(per.ordered, 0) AS DECIMAL(38,2)) AS ordered,
       CAST(COALESCE(per.paid, 0) AS DECIMAL(38,2)) AS paid,
       CAST(COALESCE(per.ordered, 0) - COALESCE(per.paid, 0) AS DECIMAL(38,2)) AS balance
FROM c LEFT JOIN per USING (customer_id)
