-- Stored references that match no parent row.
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
