-- Charged line prices against each product's current list price.
SELECT p.product_id, p.name, p.base_price, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE i.unit_price < p.base_price) AS BIGINT) AS below,
       CAST(COUNT(*) FILTER (WHERE i.unit_price = p.base_price) AS BIGINT) AS equal,
       CAST(COUNT(*) FILTER (WHERE i.unit_price > p.base_price) AS BIGINT) AS above,
       MIN(i.unit_price) AS min_unit_price, MAX(i.unit_price) AS max_unit_price
FROM shop_order_items i JOIN shop_products p USING (product_id) GROUP BY 1, 2, 3
