WITH monthly AS (
    SELECT category_name, date_trunc('month', order_date)::DATE AS month,
           sum(amount)::DECIMAL(18, 2) AS revenue
    FROM ({{categorised_lines}})
    JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue,
       CASE WHEN m.revenue IS NULL THEN NULL
            WHEN p.revenue = 0 THEN 0
            ELSE (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE * 100 END AS pct_change
FROM monthly m
LEFT JOIN monthly p
  ON p.category_name IS NOT DISTINCT FROM m.category_name AND p.month = m.month - INTERVAL 1 MONTH
