SELECT category_name,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (days_to_ship > 7) AS n_delayed_orders,
       sum(amount)::DECIMAL(18, 2) AS shipped_revenue,
       (sum(amount) FILTER (days_to_ship > 7))::DECIMAL(18, 2) AS delayed_revenue
FROM ({{categorised_lines}})
JOIN ({{timed_orders}}) USING (order_id)
WHERE days_to_ship IS NOT NULL
GROUP BY ALL
