SELECT * EXCLUDE (contact_name) FROM ({{top_customers}})
