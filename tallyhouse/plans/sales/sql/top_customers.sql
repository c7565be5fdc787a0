SELECT row_number() OVER (ORDER BY lifetime_order_value DESC NULLS LAST, customer_id) AS rank,
       customer_id, company_name, contact_name, lifetime_order_value, most_recent_order_date
FROM ({{customer_lifetime_value}})
QUALIFY rank <= 10
ORDER BY rank
