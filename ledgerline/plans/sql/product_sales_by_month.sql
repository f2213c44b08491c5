-- Lines, units and sales per product and UTC month of the order date.
WITH o AS (SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date FROM shop_orders)
SELECT i.product_id, date_trunc('month', o.order_date) AS month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(i.quantity) AS BIGINT) AS units, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS sales
FROM shop_order_items i JOIN o USING (order_id) GROUP BY 1, 2
