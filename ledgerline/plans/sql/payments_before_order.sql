-- Payments dated strictly before their order, with whole hours early.
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders)
SELECT p.payment_id, p.order_id, p.amount, timezone('UTC', p.paid_at) AS paid_at, timezone('UTC', o.order_date) AS order_date,
       CAST(floor(epoch_us(o.order_date - p.paid_at) / 3600000000.0) AS BIGINT) AS hours_early
FROM (SELECT DISTINCT * FROM shop_payments) p JOIN o USING (order_id) WHERE p.paid_at < o.order_date
