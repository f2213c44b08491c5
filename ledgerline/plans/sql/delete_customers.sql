-- Customer deletes in seq order: refused when the customer has orders, once otherwise.
WITH c AS (SELECT customer_id, arg_min(name, (email IS NULL, email)) AS name
           FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY customer_id),
r AS (SELECT seq, ref FROM delete_requests WHERE target = 'customer'),
m AS (SELECT r.seq, r.ref, c.customer_id, c.name,
             c.customer_id IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL) AS has_orders,
             ROW_NUMBER() OVER (PARTITION BY c.customer_id ORDER BY r.seq) AS nth
      FROM r LEFT JOIN c ON lower(c.customer_id) = lower(r.ref)),
d AS (SELECT *, CASE WHEN customer_id IS NULL THEN 'no_match' WHEN has_orders THEN 'rejected'
                     WHEN nth = 1 THEN 'deleted' ELSE 'no_match' END AS outcome FROM m)
SELECT seq, ref, outcome, CASE WHEN outcome <> 'no_match' THEN customer_id END AS customer_id,
       CASE WHEN outcome <> 'no_match' THEN name END AS name
FROM d
