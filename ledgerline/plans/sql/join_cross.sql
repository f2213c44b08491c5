-- Each order request's newest target order paired with every product carrying its name.
WITH c AS (SELECT DISTINCT customer_id, email FROM shop_customers WHERE email IS NOT NULL),
o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders),
n AS (SELECT c.email, arg_max(o.order_id, (o.order_date, o.order_id)) AS order_id
      FROM o JOIN c USING (customer_id) GROUP BY c.email)
SELECT r.seq, n.order_id, p.product_id
FROM order_requests r JOIN n ON n.email = r.email JOIN shop_products p ON p.name = r.product_name
