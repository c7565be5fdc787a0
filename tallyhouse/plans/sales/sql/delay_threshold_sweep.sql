WITH taken AS (
    SELECT customer_id, days_to_ship
    FROM ({{timed_orders}})
    JOIN customers USING (customer_id)
    WHERE days_to_ship IS NOT NULL
)
SELECT t::INTEGER AS threshold,
       count(customer_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers,
       count(customer_id) / (SELECT nullif(count(*), 0) FROM taken) AS share
FROM range(31) thresholds(t)
LEFT JOIN taken ON days_to_ship > t
GROUP BY t
