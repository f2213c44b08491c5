-- Open orders not fully paid: charges and receipts are one list, summed once per order.
WITH entries AS (
  SELECT order_id, quantity * unit_price AS charge, NULL AS receipt FROM shop_order_items
  UNION ALL BY NAME
  SELECT order_id, amount AS receipt FROM (SELECT DISTINCT * FROM shop_payments)
), accounts AS (
  SELECT order_id, CAST(SUM(charge) AS DECIMAL(38,2)) AS order_total, CAST(SUM(receipt) AS DECIMAL(38,2)) AS paid_total
  FROM entries GROUP BY order_id HAVING SUM(charge) > COALESCE(SUM(receipt), 0)
)
SELECT order_id, (SELECT arg_min(k.name, (k.email IS NULL, k.email)) FROM shop_customers k
                  WHERE k.customer_id = b.customer_id) AS name,
       order_total, paid_total, CAST(order_total - paid_total AS DECIMAL(38,2)) AS balance_due
FROM accounts JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders
                    WHERE status IN ('PENDING', 'IN_PRODUCTION')) b USING (order_id)
WHERE customer_id IN (SELECT customer_id FROM shop_customers)
ORDER BY balance_due DESC NULLS FIRST, order_id
