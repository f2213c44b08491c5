-- Active customers per first-order-month cohort and month offset.
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', timezone('UTC', order_date)) AS month FROM shop_orders),
c AS (SELECT customer_id, MIN(month) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS month_offset,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(COUNT(*) AS BIGINT) AS active
FROM a JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY 1, 2, 3
