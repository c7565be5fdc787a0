WITH totals AS (
    SELECT category_name, sum(amount)::DECIMAL(18, 2) AS total_revenue
    FROM ({{categorised_lines}})
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category_name NULLS LAST)
           AS rank, *
FROM totals
ORDER BY rank
