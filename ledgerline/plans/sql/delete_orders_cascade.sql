-- Order deletes in seq order with the lines and payments each removes.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
r AS (SELECT seq, ref FROM delete_requests WHERE target = 'order'),
m AS (SELECT r.seq, r.ref, o.order_id, ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY r.seq) AS nth
      FROM r LEFT JOIN o ON lower(o.order_id) = lower(r.ref)),
d AS (SELECT seq, ref, order_id, CASE WHEN order_id IS NOT NULL AND nth = 1 THEN 'deleted' ELSE 'no_match' END AS outcome FROM m),
l AS (SELECT order_id, COUNT(*) AS n FROM shop_order_items GROUP BY order_id),
p AS (SELECT order_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id)
SELECT d.seq, d.ref, d.outcome, CASE WHEN d.outcome = 'deleted' THEN d.order_id END AS order_id,
       CAST(CASE WHEN d.outcome = 'deleted' THEN COALESCE(l.n, 0) ELSE 0 END AS BIGINT) AS lines_deleted,
       CAST(CASE WHEN d.outcome = 'deleted' THEN COALESCE(p.n, 0) ELSE 0 END AS BIGINT) AS payments_deleted
FROM d LEFT JOIN l ON l.order_id = d.order_id LEFT JOIN p ON p.order_id = d.order_id
