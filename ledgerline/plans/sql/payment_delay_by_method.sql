-- Delay from order to payment per payment method, ignoring case and surrounding spaces.
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
p AS (SELECT DISTINCT * FROM shop_payments),
d AS (SELECT COALESCE(lower(trim(p.method)), 'unknown') AS method_key,
             epoch_us(p.paid_at) / 86400000000.0 - epoch_us(o.order_date) / 86400000000.0 AS delay
      FROM p JOIN o USING (order_id))
SELECT method_key, CAST(COUNT(*) AS BIGINT) AS payments, AVG(delay) AS mean_delay_days, MAX(delay) AS max_delay_days,
       CAST(COUNT(*) FILTER (WHERE delay >= 0 AND delay <= 30) AS BIGINT) AS within_30_days,
       CAST(COUNT(*) FILTER (WHERE delay >= 0 AND delay <= 60) AS BIGINT) AS within_60_days,
       CAST(COUNT(*) FILTER (WHERE delay < 0) AS BIGINT) AS before_order
FROM d GROUP BY 1
