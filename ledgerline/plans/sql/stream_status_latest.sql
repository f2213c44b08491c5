-- Each lower-cased order id's status from its non-NULL request with the greatest seq.
SELECT lower(order_id) AS order_id, arg_max(new_status, seq) AS status, MAX(seq) AS seq,
       timezone('UTC', arg_max(requested_at, seq)) AS requested_at
FROM status_updates WHERE new_status IS NOT NULL GROUP BY 1
