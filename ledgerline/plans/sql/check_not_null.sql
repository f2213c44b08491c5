-- Stored rows lacking a value in a required column.
SELECT DISTINCT * FROM (
  SELECT 'shop_customers' AS table_name, 'not_null:' || c AS rule, customer_id AS row_key FROM (
    SELECT customer_id, 'name' AS c FROM shop_customers WHERE name IS NULL
    UNION ALL SELECT customer_id, 'email' FROM shop_customers WHERE email IS NULL
    UNION ALL SELECT customer_id, 'created_at' FROM shop_customers WHERE created_at IS NULL)
  UNION ALL
  SELECT 'shop_products', 'not_null:' || c, product_id FROM (
    SELECT product_id, 'name' AS c FROM shop_products WHERE name IS NULL
    UNION ALL SELECT product_id, 'base_price' FROM shop_products WHERE base_price IS NULL
    UNION ALL SELECT product_id, 'material' FROM shop_products WHERE material IS NULL
    UNION ALL SELECT product_id, 'is_customizable' FROM shop_products WHERE is_customizable IS NULL
    UNION ALL SELECT product_id, 'created_at' FROM shop_products WHERE created_at IS NULL)
  UNION ALL
  SELECT 'shop_orders', 'not_null:' || c, order_id FROM (
    SELECT order_id, 'customer_id' AS c FROM shop_orders WHERE customer_id IS NULL
    UNION ALL SELECT order_id, 'order_date' FROM shop_orders WHERE order_date IS NULL
    UNION ALL SELECT order_id, 'status' FROM shop_orders WHERE status IS NULL)
  UNION ALL
  SELECT 'shop_order_items', 'not_null:' || c, order_item_id FROM (
    SELECT order_item_id, 'order_id' AS c FROM shop_order_items WHERE order_id IS NULL
    UNION ALL SELECT order_item_id, 'product_id' FROM shop_order_items WHERE product_id IS NULL
    UNION ALL SELECT order_item_id, 'quantity' FROM shop_order_items WHERE quantity IS NULL
    UNION ALL SELECT order_item_id, 'unit_price' FROM shop_order_items WHERE unit_price IS NULL)
  UNION ALL
  SELECT 'shop_payments', 'not_null:' || c, payment_id FROM (
    SELECT payment_id, 'order_id' AS c FROM shop_payments WHERE order_id IS NULL
    UNION ALL SELECT payment_id, 'amount' FROM shop_payments WHERE amount IS NULL
    UNION ALL SELECT payment_id, 'method' FROM shop_payments WHERE method IS NULL
    UNION ALL SELECT payment_id, 'paid_at' FROM shop_payments WHERE paid_at IS NULL))
