WITH states AS (
    SELECT false AS is_new, order_id, customer_id, order_date FROM order_headers
    UNION ALL
    SELECT true, order_id, customer_id, order_date FROM ({{order_changes_merge}})
), figures AS (
    SELECT customer_id,
           (sum(amount) FILTER (NOT is_new))::DECIMAL(18, 2) AS old_value,
           (sum(amount) FILTER (is_new))::DECIMAL(18, 2) AS new_value,
           (max(order_date) FILTER (NOT is_new))::DATE AS old_recent_date,
           (max(order_date) FILTER (is_new))::DATE AS new_recent_date
    FROM states
    JOIN ({{priced_lines}}) USING (order_id)
    JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT * FROM figures
WHERE old_value IS DISTINCT FROM new_value OR old_recent_date IS DISTINCT FROM new_recent_date
