-- Order lines in their declared types.
SELECT order_item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity, CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
       custom_text, font, color, specs FROM shop_order_items
