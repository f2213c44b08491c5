-- Recency, frequency and money scores 1-5 at the report instant.
WITH o AS (SELECT DISTINCT order_id, customer_id, timezone('UTC', order_date) AS order_date FROM shop_orders
           WHERE timezone('UTC', order_date) <= TIMESTAMP '2026-09-15 12:00:00'),
t AS (SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY order_id),
per AS (
  SELECT o.customer_id,
         CAST(floor(epoch_us(TIMESTAMP '2026-09-15 12:00:00' - MAX(o.order_date)) / 86400000000.0) AS INTEGER) AS recency_days,
         CAST(COUNT(*) AS BIGINT) AS frequency,
         CAST(COALESCE(SUM(t.order_total), 0) AS DECIMAL(38,2)) AS monetary
  FROM o LEFT JOIN t USING (order_id) GROUP BY o.customer_id),
n AS (SELECT COUNT(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY frequency) - 1) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY monetary) - 1) / n.n) AS INTEGER) AS m_score
FROM per, n
