-- Payments, cash and share of all cash per method, ignoring case and surrounding spaces.
WITH p AS (SELECT DISTINCT * FROM shop_payments)
SELECT COALESCE(lower(trim(method)), 'unknown') AS method_key, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS amount,
       CAST(SUM(amount) AS DOUBLE) / (SELECT CAST(SUM(amount) AS DOUBLE) FROM p) AS share
FROM p GROUP BY 1
