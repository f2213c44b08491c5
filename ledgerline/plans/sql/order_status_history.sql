-- Status versions of each updated order with their validity intervals.
WITH k AS (SELECT DISTINCT lower(order_id) AS k, order_id, status, order_date FROM shop_orders),
a AS (SELECT k.order_id, r.seq, r.new_status, r.requested_at, k.status AS stored_status, k.order_date,
             ROW_NUMBER() OVER (PARTITION BY k.order_id ORDER BY r.seq) AS version
      FROM status_updates r JOIN k ON k.k = lower(r.order_id) WHERE r.new_status IS NOT NULL),
v AS (SELECT order_id, 0 AS version, stored_status AS status, order_date AS valid_from FROM a WHERE version = 1
      UNION ALL SELECT order_id, version, new_status, requested_at FROM a)
SELECT order_id, CAST(version AS INTEGER) AS version, status, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', LEAD(valid_from) OVER (PARTITION BY order_id ORDER BY version)) AS valid_to
FROM v
