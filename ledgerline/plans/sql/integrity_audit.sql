-- Violations per table and rule across the four checks, with the least offending key.
WITH nn AS (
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
),
un AS (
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
),
vr AS (
SELECT DISTINCT * FROM (
  SELECT 'shop_products' AS table_name, 'base_price>=0' AS rule, product_id AS row_key, CAST(base_price AS VARCHAR) AS value
  FROM shop_products WHERE base_price < 0
  UNION ALL SELECT 'shop_order_items', 'quantity>0', order_item_id, CAST(quantity AS VARCHAR)
  FROM shop_order_items WHERE quantity <= 0
  UNION ALL SELECT 'shop_order_items', 'unit_price>=0', order_item_id, CAST(unit_price AS VARCHAR)
  FROM shop_order_items WHERE unit_price < 0
  UNION ALL SELECT 'shop_payments', 'amount>0', payment_id, CAST(amount AS VARCHAR)
  FROM shop_payments WHERE amount <= 0)
),
fk AS (
SELECT DISTINCT * FROM (
  SELECT 'shop_orders' AS table_name, 'fk:customer_id->shop_customers' AS rule, order_id AS row_key, customer_id AS missing
  FROM shop_orders o WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'shop_order_items', 'fk:order_id->shop_orders', order_item_id, order_id
  FROM shop_order_items i WHERE order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
  UNION ALL SELECT 'shop_order_items', 'fk:product_id->shop_products', order_item_id, product_id
  FROM shop_order_items i WHERE product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
  UNION ALL SELECT 'shop_payments', 'fk:order_id->shop_orders', payment_id, order_id
  FROM shop_payments p WHERE order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id))
),
k AS (SELECT table_name, rule, row_key AS k FROM nn UNION ALL SELECT table_name, rule, value FROM un
      UNION ALL SELECT table_name, rule, row_key FROM vr UNION ALL SELECT table_name, rule, row_key FROM fk)
SELECT table_name, rule, CAST(COUNT(*) AS BIGINT) AS violations, MIN(k) AS sample_key FROM k GROUP BY 1, 2
