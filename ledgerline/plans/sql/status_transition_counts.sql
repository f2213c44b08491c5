-- Transitions between statuses when the status requests are applied in seq order.
WITH k AS (SELECT DISTINCT lower(order_id) AS k, order_id, status FROM shop_orders),
a AS (SELECT k.order_id, r.new_status,
             COALESCE(LAG(r.new_status) OVER (PARTITION BY k.order_id ORDER BY r.seq), NULL) AS prev,
             ROW_NUMBER() OVER (PARTITION BY k.order_id ORDER BY r.seq) AS nth, k.status AS stored_status
      FROM status_updates r JOIN k ON k.k = lower(r.order_id) WHERE r.new_status IS NOT NULL)
SELECT CASE WHEN nth = 1 THEN stored_status ELSE prev END AS from_status, new_status AS to_status,
       CAST(COUNT(*) AS BIGINT) AS transitions, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM a GROUP BY 1, 2
