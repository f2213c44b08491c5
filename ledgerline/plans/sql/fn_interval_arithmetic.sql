-- Order dates six months earlier, and one month later less a day.
SELECT DISTINCT order_id, timezone('UTC', order_date) - INTERVAL 6 MONTH AS six_months_before,
       timezone('UTC', order_date) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS month_later_less_a_day FROM shop_orders
