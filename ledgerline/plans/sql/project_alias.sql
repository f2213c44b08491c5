-- Line ids with a literal kind and the line total.
SELECT order_item_id, 'line' AS kind, CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_total FROM shop_order_items
