-- Gap count, mean and longest gap in days between consecutive orders of repeat customers.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders),
g AS (SELECT customer_id, order_date,
             epoch_us(order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)) / 1e6 AS gap_s
      FROM o)
SELECT customer_id, CAST(COUNT(*) - 1 AS BIGINT) AS gaps,
       epoch_us(MAX(order_date) - MIN(order_date)) / 1e6 / (COUNT(*) - 1) / 86400.0 AS mean_gap_days,
       MAX(gap_s) / 86400.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
