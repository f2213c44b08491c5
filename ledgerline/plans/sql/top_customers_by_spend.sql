-- The ten stored customers who paid the most on their orders.
WITH c AS (SELECT customer_id, arg_min(name, (email IS NULL, email)) AS name
           FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY customer_id),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
p AS (SELECT DISTINCT * FROM shop_payments),
paid AS (SELECT o.customer_id, SUM(p.amount) AS paid_total FROM p JOIN o USING (order_id) GROUP BY 1),
n AS (SELECT customer_id, COUNT(*) AS orders FROM o GROUP BY 1),
r AS (SELECT paid.customer_id, c.name, paid.paid_total,
             ROW_NUMBER() OVER (ORDER BY paid.paid_total DESC, paid.customer_id) AS rank
      FROM paid JOIN c USING (customer_id))
SELECT CAST(rank AS INTEGER) AS rank, r.customer_id, r.name, CAST(r.paid_total AS DECIMAL(38,2)) AS paid_total,
       CAST(n.orders AS BIGINT) AS orders
FROM r LEFT JOIN n USING (customer_id) WHERE rank <= 10
