SELECT ['detail', 'category', 'country', 'total'][grouping(category_name, ship_country) + 1]
           AS level,
       category_name, ship_country,
       count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders,
       (sum(unit_price::DECIMAL(24, 4) * quantity) FILTER (amount IS NOT NULL))::DECIMAL(18, 2)
           AS gross,
       sum(amount)::DECIMAL(18, 2) AS revenue
FROM ({{categorised_lines}})
JOIN order_headers USING (order_id)
GROUP BY CUBE (category_name, ship_country)
HAVING count(*) > 0
