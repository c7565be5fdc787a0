-- The customers that get a forecast, and what they really spent.
SELECT customer_id,
       coalesce(sum(amount) FILTER (order_day BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'), 0)
           ::DECIMAL(18, 2) AS actual_revenue
FROM ({{priced_lines}})
JOIN ({{timed_orders}}) USING (order_id)
JOIN customers USING (customer_id)
GROUP BY ALL
HAVING min(order_day) < DATE '2024-04-01'
