-- Rows, distinct rows without the id, NULL person keys and NULL statuses per source table.
SELECT 'craft_market_wide' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email, order_created_date, order_completion_date, order_status FROM craft_market_wide)) AS distinct_rows, CAST(count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_birthday IS NULL OR customer_name IS NULL OR customer_birthday IS NULL) AS BIGINT) AS null_person_keys, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_status FROM craft_market_wide
UNION ALL
SELECT 'craft_market_masters_products' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_name, product_description, product_type, product_price FROM craft_market_masters_products)) AS distinct_rows, CAST(count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_birthday IS NULL) AS BIGINT) AS null_person_keys, CAST(0 AS BIGINT) AS null_status FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_orders_customers' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT product_id, craftsman_id, customer_id, customer_name, customer_address, customer_birthday, customer_email, order_created_date, order_completion_date, order_status FROM craft_market_orders_customers)) AS distinct_rows, CAST(count(*) FILTER (WHERE customer_name IS NULL OR customer_birthday IS NULL) AS BIGINT) AS null_person_keys, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_status FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_craftsmans' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans)) AS distinct_rows, CAST(count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_birthday IS NULL) AS BIGINT) AS null_person_keys, CAST(0 AS BIGINT) AS null_status FROM craft_market_craftsmans
UNION ALL
SELECT 'craft_market_customers' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers)) AS distinct_rows, CAST(count(*) FILTER (WHERE customer_name IS NULL OR customer_birthday IS NULL) AS BIGINT) AS null_person_keys, CAST(0 AS BIGINT) AS null_status FROM craft_market_customers
UNION ALL
SELECT 'craft_market_orders' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status, product_name, product_description, product_type, product_price FROM craft_market_orders)) AS distinct_rows, CAST(0 AS BIGINT) AS null_person_keys, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_status FROM craft_market_orders
