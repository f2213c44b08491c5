-- Line values and the difference between charged and list price.
SELECT i.order_item_id, CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS line_value,
       CAST(i.unit_price - p.base_price AS DECIMAL(11,2)) AS price_difference
FROM shop_order_items i JOIN shop_products p USING (product_id)
