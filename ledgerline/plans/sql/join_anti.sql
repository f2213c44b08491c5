-- Products no line refers to.
SELECT product_id, name FROM shop_products
WHERE product_id NOT IN (SELECT product_id FROM shop_order_items WHERE product_id IS NOT NULL)
