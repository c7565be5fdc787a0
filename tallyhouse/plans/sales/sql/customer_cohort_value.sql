WITH bought AS (
    SELECT customer_id, order_date, amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM ({{priced_lines}})
    JOIN order_headers USING (order_id)
    JOIN customers USING (customer_id)
    WHERE order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS month_index,
           count(DISTINCT customer_id) AS n_active, sum(amount) AS amount
    FROM bought
    GROUP BY ALL
)
SELECT cohort_month, month_index, cohort_size, n_active, amount::DECIMAL(18, 2) AS revenue,
       (sum(amount) OVER (PARTITION BY cohort_month ORDER BY month_index))::DECIMAL(18, 2)
           AS cumulative_revenue
FROM months
JOIN sizes USING (cohort_month)
