-- Every distinct order with its total, amount paid, balance and payment state.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT DISTINCT * FROM shop_payments),
t AS (SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY order_id),
pt AS (SELECT order_id, SUM(amount) AS paid_total FROM p GROUP BY order_id),
b AS (
  SELECT o.order_id, o.customer_id, o.status,
         CAST(COALESCE(t.order_total, 0) AS DECIMAL(38,2)) AS order_total,
         CAST(COALESCE(pt.paid_total, 0) AS DECIMAL(38,2)) AS paid_total
  FROM o LEFT JOIN t USING (order_id) LEFT JOIN pt USING (order_id))
SELECT order_id, customer_id, status, order_total, paid_total,
       CAST(order_total - paid_total AS DECIMAL(38,2)) AS balance,
       CASE WHEN paid_total = order_total THEN 'paid'
            WHEN paid_total > order_total THEN 'overpaid'
            WHEN paid_total <= 0 THEN 'unpaid'
            ELSE 'partly_paid' END AS payment_state
FROM b
