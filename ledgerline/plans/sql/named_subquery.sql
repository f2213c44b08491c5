-- Open orders that owe something: a running account per order, filtered to open ones at the end.
SELECT order_id, CAST(SUM(charge) AS DECIMAL(31,2)) AS order_total, CAST(SUM(receipt) AS DECIMAL(20,2)) AS paid_total,
       CAST(SUM(charge) - SUM(receipt) AS DECIMAL(32,2)) AS balance_due
FROM (SELECT order_id, quantity * unit_price AS charge, NULL AS receipt FROM shop_order_items
      UNION ALL BY NAME SELECT DISTINCT order_id, payment_id, amount AS receipt FROM shop_payments)
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status IN ('PENDING', 'IN_PRODUCTION'))
GROUP BY order_id HAVING SUM(charge) > COALESCE(SUM(receipt), 0)
