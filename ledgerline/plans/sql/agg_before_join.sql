-- Per order with lines: total and amount paid, each reduced before the join.
WITH t AS (SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY 1),
p AS (SELECT order_id, SUM(amount) AS paid_total FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1)
SELECT t.order_id, CAST(t.order_total AS DECIMAL(38,2)) AS order_total, CAST(COALESCE(p.paid_total, 0) AS DECIMAL(38,2)) AS paid_total
FROM t LEFT JOIN p USING (order_id)
