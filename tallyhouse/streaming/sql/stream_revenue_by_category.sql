SELECT category_name, count(*) AS n_lines, sum(amount)::DECIMAL(18, 2) AS total_revenue
FROM ({{categorised_lines}})
GROUP BY ALL
