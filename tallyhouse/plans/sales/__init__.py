"""Sales order reports: revenue, customers and shipping."""
