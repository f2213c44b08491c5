-- The five greatest order ids with lines and a customer; only those orders' lines are summed.
WITH last_five AS (
  SELECT DISTINCT order_id, status, customer_id FROM shop_orders
  WHERE order_id IN (SELECT order_id FROM shop_order_items) AND customer_id IN (SELECT customer_id FROM shop_customers)
  ORDER BY order_id DESC LIMIT 5
)
SELECT order_id, status,
       (SELECT first(name ORDER BY email NULLS LAST) FROM shop_customers k WHERE k.customer_id = f.customer_id) AS name,
       (SELECT CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) FROM shop_order_items i WHERE i.order_id = f.order_id) AS order_total
FROM last_five f ORDER BY order_id DESC
