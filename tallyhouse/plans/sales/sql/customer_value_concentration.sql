SELECT row_number() OVER so_far AS rank, customer_id, lifetime_order_value,
       (sum(lifetime_order_value) OVER so_far)::DECIMAL(18, 2) AS cumulative_value,
       (sum(lifetime_order_value) OVER so_far)::DOUBLE / (sum(lifetime_order_value) OVER ())::DOUBLE
           AS cumulative_share
FROM ({{customer_lifetime_value}})
WHERE lifetime_order_value > 0
WINDOW so_far AS (ORDER BY lifetime_order_value DESC, customer_id)
