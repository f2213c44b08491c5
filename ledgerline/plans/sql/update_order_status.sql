-- Status requests applied in seq order: outcome and the status each request replaced.
WITH k AS (SELECT DISTINCT lower(order_id) AS k, order_id AS stored_id, status AS stored_status FROM shop_orders),
m AS (SELECT r.seq, r.order_id AS req_id, r.new_status, k.stored_id, k.stored_status
      FROM status_updates r LEFT JOIN k ON k.k = lower(r.order_id)),
a AS (SELECT seq, CASE WHEN ROW_NUMBER() OVER w = 1 THEN stored_status ELSE LAG(new_status) OVER w END AS old_status
      FROM m WHERE new_status IS NOT NULL AND stored_id IS NOT NULL
      WINDOW w AS (PARTITION BY stored_id ORDER BY seq))
SELECT m.seq, COALESCE(m.stored_id, m.req_id) AS order_id,
       CASE WHEN m.new_status IS NULL THEN 'rejected' WHEN m.stored_id IS NULL THEN 'no_match' ELSE 'updated' END AS outcome,
       a.old_status, m.new_status
FROM m LEFT JOIN a USING (seq)
