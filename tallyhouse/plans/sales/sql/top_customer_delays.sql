SELECT rank AS customer_rank, customer_id, lifetime_order_value, order_id, days_to_ship,
       sum(amount)::DECIMAL(18, 2) AS order_value
FROM ({{top_customers}})
JOIN ({{timed_orders}}) USING (customer_id)
LEFT JOIN ({{priced_lines}}) USING (order_id)
WHERE days_to_ship > 7
GROUP BY ALL
