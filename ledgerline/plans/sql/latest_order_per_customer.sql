-- Each customer's newest order, ties going to the greatest order id.
SELECT customer_id, order_id, timezone('UTC', order_date) AS order_date, status
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM shop_orders)) WHERE rn = 1
