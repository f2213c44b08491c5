-- Per ordering customer and UTC month: value ordered, cash paid and the running balance.
WITH o AS (SELECT DISTINCT order_id, customer_id, timezone('UTC', order_date) AS order_date FROM shop_orders),
t AS (SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY 1),
ord AS (SELECT o.customer_id, date_trunc('month', o.order_date) AS month, SUM(COALESCE(t.order_total, 0)) AS ordered
        FROM o LEFT JOIN t USING (order_id) GROUP BY 1, 2),
pd AS (SELECT o.customer_id, date_trunc('month', timezone('UTC', p.paid_at)) AS month, SUM(p.amount) AS paid
       FROM (SELECT DISTINCT * FROM shop_payments) p JOIN o USING (order_id) GROUP BY 1, 2),
m AS (SELECT COALESCE(ord.customer_id, pd.customer_id) AS customer_id, COALESCE(ord.month, pd.month) AS month,
             COALESCE(ord.ordered, 0) AS ordered, COALESCE(pd.paid, 0) AS paid
      FROM ord FULL JOIN pd ON ord.customer_id = pd.customer_id AND ord.month = pd.month)
SELECT customer_id, month, CAST(ordered AS DECIMAL(38,2)) AS ordered, CAST(paid AS DECIMAL(38,2)) AS paid,
       CAST(SUM(ordered - paid) OVER (PARTITION BY customer_id ORDER BY month) AS DECIMAL(38,2)) AS balance_to_date
FROM m
