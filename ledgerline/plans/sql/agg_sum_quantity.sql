-- Units per product name.
SELECT p.name, CAST(SUM(i.quantity) AS BIGINT) AS qty_sold FROM shop_order_items i JOIN shop_products p USING (product_id) GROUP BY 1
