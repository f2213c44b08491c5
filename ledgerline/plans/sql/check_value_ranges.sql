-- Stored rows breaking a price, quantity or amount rule, with the offending value as text.
SELECT DISTINCT * FROM (
  SELECT 'shop_products' AS table_name, 'base_price>=0' AS rule, product_id AS row_key, CAST(base_price AS VARCHAR) AS value
  FROM shop_products WHERE base_price < 0
  UNION ALL SELECT 'shop_order_items', 'quantity>0', order_item_id, CAST(quantity AS VARCHAR)
  FROM shop_order_items WHERE quantity <= 0
  UNION ALL SELECT 'shop_order_items', 'unit_price>=0', order_item_id, CAST(unit_price AS VARCHAR)
  FROM shop_order_items WHERE unit_price < 0
  UNION ALL SELECT 'shop_payments', 'amount>0', payment_id, CAST(amount AS VARCHAR)
  FROM shop_payments WHERE amount <= 0)
