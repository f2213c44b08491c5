-- Payment total per order id.
SELECT order_id, CAST(SUM(amount) AS DECIMAL(20,2)) AS paid_total FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1
