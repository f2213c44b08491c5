-- Unpaid balances of open orders bucketed by whole days since the order at the report instant.
WITH o AS (SELECT DISTINCT order_id, timezone('UTC', order_date) AS order_date, status FROM shop_orders),
p AS (SELECT DISTINCT * FROM shop_payments),
t AS (SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY order_id),
pt AS (SELECT order_id, SUM(amount) AS paid_total FROM p GROUP BY order_id),
due AS (
  SELECT o.order_id, o.order_date, t.order_total - COALESCE(pt.paid_total, 0) AS balance_due,
         CAST(floor(epoch_us(TIMESTAMP '2026-09-15 12:00:00' - o.order_date) / 86400000000.0) AS INTEGER) AS age_days
  FROM o JOIN t USING (order_id) LEFT JOIN pt USING (order_id)
  WHERE o.status IN ('PENDING', 'IN_PRODUCTION'))
SELECT CASE WHEN age_days < 0 THEN 'future' WHEN age_days <= 30 THEN '0-30'
            WHEN age_days <= 60 THEN '31-60' WHEN age_days <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(balance_due) AS DECIMAL(38,2)) AS balance_due,
       MIN(order_date) AS oldest_order_date
FROM due WHERE balance_due > 0 GROUP BY 1
