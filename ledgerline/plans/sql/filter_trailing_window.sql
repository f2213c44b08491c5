-- Payments since six months before the report instant.
SELECT DISTINCT payment_id, timezone('UTC', paid_at) AS paid_at FROM shop_payments
WHERE timezone('UTC', paid_at) >= TIMESTAMP '2026-09-15 12:00:00' - INTERVAL 6 MONTH
