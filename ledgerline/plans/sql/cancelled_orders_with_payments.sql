-- Cancelled orders whose payments sum above zero.
WITH c AS (SELECT customer_id, arg_min(email, (email IS NULL, email)) AS email
           FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY customer_id),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE status = 'CANCELLED'),
p AS (SELECT order_id, COUNT(*) AS payments, SUM(amount) AS refund_due, MAX(timezone('UTC', paid_at)) AS last_paid_at
      FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id)
SELECT o.order_id, o.customer_id, c.email, CAST(p.payments AS BIGINT) AS payments,
       CAST(p.refund_due AS DECIMAL(20,2)) AS refund_due, p.last_paid_at
FROM o JOIN p USING (order_id) LEFT JOIN c USING (customer_id) WHERE p.refund_due > 0
