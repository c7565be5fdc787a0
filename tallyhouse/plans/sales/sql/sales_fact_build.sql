SELECT order_id, product_id, date_trunc('month', order_date)::DATE AS month,
       order_date::DATE AS order_date,
       (shipped_date::DATE - order_date::DATE)::INTEGER AS days_to_ship,
       customer_id, company_name, country, category_name, n_lines, revenue
FROM (SELECT order_id, product_id, count(*) AS n_lines, sum(amount)::DECIMAL(38, 6) AS revenue
      FROM ({{priced_lines}})
      GROUP BY ALL)
JOIN ({{order_changes_merge}}) USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
