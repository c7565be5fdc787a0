-- The categories and days that get a forecast, and their real revenue.
SELECT category_name, DATE '2024-06-03' + ahead::INTEGER AS day,
       coalesce(sum(amount) FILTER (order_day - DATE '2024-06-03' = ahead), 0)::DECIMAL(18, 2)
           AS actual_revenue
FROM ({{categorised_lines}})
JOIN ({{timed_orders}}) USING (order_id), range(28) days(ahead)
GROUP BY category_name, ahead
HAVING min(order_day) < DATE '2024-06-03'
