-- Order total per order id, status and customer name.
WITH o AS (SELECT DISTINCT order_id, customer_id, status FROM shop_orders),
c AS (SELECT DISTINCT customer_id, name FROM shop_customers)
SELECT o.order_id, o.status, c.name, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS order_total
FROM o JOIN c USING (customer_id) JOIN shop_order_items i USING (order_id) GROUP BY 1, 2, 3
