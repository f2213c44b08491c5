-- The three best-selling product names per UTC month of the order date.
WITH o AS (SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date FROM shop_orders),
s AS (SELECT date_trunc('month', o.order_date) AS month, p.name, SUM(i.quantity) AS qty_sold
      FROM shop_order_items i JOIN o USING (order_id) JOIN shop_products p USING (product_id) GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY qty_sold DESC, name) AS rank FROM s)
SELECT month, CAST(rank AS INTEGER) AS rank, name, CAST(qty_sold AS BIGINT) AS qty_sold FROM r WHERE rank <= 3
