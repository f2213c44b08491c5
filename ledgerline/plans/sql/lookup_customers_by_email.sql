-- Stored customers carrying exactly each order request's email.
WITH c AS (SELECT DISTINCT customer_id, email, name FROM shop_customers WHERE email IS NOT NULL)
SELECT r.seq, r.email, c.customer_id, c.name FROM order_requests r LEFT JOIN c ON c.email = r.email
WHERE r.email IS NOT NULL
