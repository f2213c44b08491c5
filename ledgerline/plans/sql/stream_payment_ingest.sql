-- Each payment once.
SELECT DISTINCT payment_id, order_id, amount, method, timezone('UTC', paid_at) AS paid_at FROM shop_payments
