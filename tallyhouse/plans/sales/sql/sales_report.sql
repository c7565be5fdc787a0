WITH stacked AS (
    SELECT 1 AS result_set, rank, category_name, total_revenue AS revenue
    FROM ({{revenue_by_category}})
    UNION ALL BY NAME
    SELECT 2 AS result_set, rank, customer_id, company_name, contact_name,
           lifetime_order_value AS revenue, most_recent_order_date AS order_date
    FROM ({{top_customers}})
    UNION ALL BY NAME
    SELECT 3 AS result_set, row_number() OVER (ORDER BY days_to_ship DESC, order_id) AS rank, *
    FROM ({{delayed_orders}})
)
SELECT result_set, rank, category_name, customer_id, company_name, contact_name, revenue,
       order_id, order_date, shipped_date, days_to_ship, shipment_status
FROM stacked
