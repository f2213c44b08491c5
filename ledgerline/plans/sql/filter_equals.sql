-- Customers whose email equals some order request's email.
SELECT DISTINCT customer_id, email FROM shop_customers WHERE email IN (SELECT email FROM order_requests)
