-- Lines, units and sales per product and UTC hour of the order.
WITH o AS (SELECT DISTINCT order_id, date_trunc('hour', timezone('UTC', order_date)) AS hour_start FROM shop_orders)
SELECT i.product_id, o.hour_start, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS sales
FROM shop_order_items i JOIN o USING (order_id) GROUP BY 1, 2
