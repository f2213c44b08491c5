-- Open orders with lines and a customer: lines are totalled first, then looked up per order.
WITH worth AS MATERIALIZED (
  SELECT order_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS order_total FROM shop_order_items GROUP BY ALL
), known AS (
  SELECT customer_id, first(name ORDER BY email NULLS LAST) AS customer FROM shop_customers GROUP BY ALL
)
SELECT DISTINCT order_id, status, customer, order_total
FROM worth NATURAL JOIN (SELECT order_id, customer_id, status FROM shop_orders) NATURAL JOIN known
WHERE status IN ('PENDING', 'IN_PRODUCTION')
ORDER BY order_id
