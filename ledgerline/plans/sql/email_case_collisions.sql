-- Emails shared by different customers once case and surrounding spaces are ignored.
SELECT lower(trim(email)) AS email_norm, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT email) AS BIGINT) AS variants
FROM (SELECT DISTINCT * FROM shop_customers) WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT customer_id) >= 2
