-- Products deleted by name requests: those no order line refers to, with the first request naming them.
WITH n AS (SELECT ref AS name, MIN(seq) AS seq FROM delete_requests WHERE target = 'product_name' GROUP BY ref)
SELECT n.seq, p.product_id, p.name, p.base_price, p.material
FROM shop_products p JOIN n USING (name)
WHERE p.product_id NOT IN (SELECT product_id FROM shop_order_items WHERE product_id IS NOT NULL)
