WITH sold AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month, sum(quantity)::BIGINT AS q,
           sum(unit_price::DECIMAL(24, 4) * quantity)::DECIMAL(28, 4) AS g,
           sum(amount)::DECIMAL(30, 6) AS r
    FROM ({{priced_lines}}) JOIN order_headers USING (order_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT product_id, month, this.q IS NOT NULL AS is_sold,
           coalesce(this.q > 0 AND earlier.q > 0, false) AS continues,
           coalesce(earlier.r, 0) AS r1, coalesce(this.r, 0) AS r2, this.g - earlier.g AS gross_change,
           (sign(earlier.g) * (((abs(earlier.g) * 20000)::HUGEINT + earlier.q) // nullif(2 * earlier.q, 0))
            * (this.q - earlier.q))::DECIMAL(30, 0) * 0.0001 AS volume
    FROM sold AS this
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM sold) AS earlier
        USING (product_id, month)
)
SELECT category_name, month,
       round(sum(r1), 2)::DECIMAL(18, 2) AS previous_revenue,
       round(sum(r2), 2)::DECIMAL(18, 2) AS revenue,
       round(sum(if(continues, volume, 0)), 2)::DECIMAL(18, 2) AS volume_effect,
       round(sum(if(continues, gross_change - volume, 0)), 2)::DECIMAL(18, 2) AS price_effect,
       round(sum(if(continues, r2 - r1 - gross_change, 0)), 2)::DECIMAL(18, 2) AS discount_effect,
       round(sum(if(continues, 0, r2 - r1)), 2)::DECIMAL(18, 2) AS range_effect
FROM paired JOIN products USING (product_id) JOIN categories USING (category_id)
GROUP BY ALL
HAVING bool_or(is_sold)
