-- Row counts of the six warehouse tables.
SELECT 'd_craftsmans' AS table_name, count(*) AS row_count FROM d_craftsmans
UNION ALL SELECT 'd_customers' AS table_name, count(*) AS row_count FROM d_customers
UNION ALL SELECT 'd_products' AS table_name, count(*) AS row_count FROM d_products
UNION ALL SELECT 'f_orders' AS table_name, count(*) AS row_count FROM f_orders
UNION ALL SELECT 'craftsman_report_datamart' AS table_name, count(*) AS row_count FROM craftsman_report_datamart
UNION ALL SELECT 'load_dates_craftsman_report_datamart' AS table_name, count(*) AS row_count FROM load_dates_craftsman_report_datamart
