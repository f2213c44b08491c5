-- Orders with lines whose payments exceed their total, with the credit owed back.
WITH c AS (SELECT customer_id, arg_min(email, (email IS NULL, email)) AS email
           FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY customer_id),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
p AS (SELECT DISTINCT * FROM shop_payments),
t AS (SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY order_id),
pt AS (SELECT order_id, SUM(amount) AS paid_total FROM p GROUP BY order_id),
b AS (SELECT o.order_id, o.customer_id, t.order_total, COALESCE(pt.paid_total, 0) AS paid_total
      FROM o JOIN t USING (order_id) LEFT JOIN pt USING (order_id))
SELECT b.order_id, b.customer_id, c.email, CAST(b.order_total AS DECIMAL(38,2)) AS order_total,
       CAST(b.paid_total AS DECIMAL(38,2)) AS paid_total, CAST(b.paid_total - b.order_total AS DECIMAL(38,2)) AS credit
FROM b LEFT JOIN c USING (customer_id) WHERE b.paid_total > b.order_total
ORDER BY credit DESC, order_id
