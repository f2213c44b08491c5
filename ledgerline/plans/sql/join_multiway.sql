-- Lines with their product's and customer's names.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
c AS (SELECT DISTINCT customer_id, name FROM shop_customers)
SELECT i.order_item_id, i.order_id, p.name AS product, c.name AS customer
FROM shop_order_items i JOIN o USING (order_id) JOIN shop_products p USING (product_id) JOIN c USING (customer_id)
