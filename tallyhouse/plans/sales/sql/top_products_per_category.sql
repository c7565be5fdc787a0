WITH sold AS (
    SELECT category_name, product_id, product_name,
           sum(amount)::DECIMAL(18, 2) AS revenue,
           (sum(sum(amount)) OVER (PARTITION BY category_name))::DECIMAL(18, 2) AS whole
    FROM ({{categorised_lines}})
    GROUP BY category_name, product_id, product_name
)
SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC NULLS LAST, product_id)
           AS rank,
       product_id, product_name, revenue,
       revenue::DOUBLE / nullif(whole, 0)::DOUBLE AS share
FROM sold
QUALIFY rank <= 5
