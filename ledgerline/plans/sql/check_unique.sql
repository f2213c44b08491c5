-- Key values and customer emails on two or more stored rows.
SELECT 'shop_customers' AS table_name, 'unique:customer_id' AS rule, customer_id AS value, CAST(COUNT(*) AS BIGINT) AS rows
FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_customers', 'unique:email', email, COUNT(*) FROM shop_customers
  WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_products', 'unique:product_id', product_id, COUNT(*) FROM shop_products
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_orders', 'unique:order_id', order_id, COUNT(*) FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_order_items', 'unique:order_item_id', order_item_id, COUNT(*) FROM shop_order_items
  WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_payments', 'unique:payment_id', payment_id, COUNT(*) FROM shop_payments
  WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING COUNT(*) >= 2
