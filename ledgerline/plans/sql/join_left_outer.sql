-- Every order with its payment total or NULL.
SELECT o.order_id, CAST(p.paid_total AS DECIMAL(38,2)) AS paid_total
FROM (SELECT DISTINCT order_id FROM shop_orders) o
LEFT JOIN (SELECT order_id, SUM(amount) AS paid_total FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1) p USING (order_id)
