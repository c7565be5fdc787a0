SELECT * FROM ({{sales_report}}) WHERE result_set < 3 OR days_to_ship > 10
