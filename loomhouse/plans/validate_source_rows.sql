-- Every failed load check per source row.
SELECT 'craft_market_wide' AS table_name, order_id AS row_id, 'null_key' AS "check", 'craftsman' AS detail FROM craft_market_wide WHERE craftsman_name IS NULL OR craftsman_birthday IS NULL
UNION ALL
SELECT 'craft_market_wide', order_id, 'null_lookup', 'craftsman' FROM craft_market_wide WHERE craftsman_address IS NULL OR craftsman_email IS NULL
UNION ALL
SELECT 'craft_market_wide' AS table_name, order_id AS row_id, 'null_key' AS "check", 'customer' AS detail FROM craft_market_wide WHERE customer_name IS NULL OR customer_birthday IS NULL
UNION ALL
SELECT 'craft_market_wide', order_id, 'null_lookup', 'customer' FROM craft_market_wide WHERE customer_address IS NULL OR customer_email IS NULL
UNION ALL
SELECT 'craft_market_wide', order_id, 'null_key', 'product' FROM craft_market_wide WHERE product_name IS NULL OR product_description IS NULL OR product_type IS NULL
UNION ALL
SELECT 'craft_market_wide', order_id, 'null_lookup', 'product' FROM craft_market_wide WHERE product_price IS NULL
UNION ALL
SELECT 'craft_market_wide', order_id, 'unknown_status', NULL FROM craft_market_wide WHERE order_status IS NULL OR order_status NOT IN ('created', 'in progress', 'delivery', 'done')
UNION ALL
SELECT 'craft_market_wide', order_id, 'completion_before_creation', NULL FROM craft_market_wide WHERE order_completion_date < order_created_date
UNION ALL
SELECT 'craft_market_wide', order_id, 'done_without_completion', NULL FROM craft_market_wide WHERE order_status = 'done' AND order_completion_date IS NULL
UNION ALL
SELECT 'craft_market_wide', order_id, 'open_with_completion', NULL FROM craft_market_wide WHERE order_status IS NOT NULL AND order_status <> 'done' AND order_completion_date IS NOT NULL
UNION ALL
SELECT 'craft_market_masters_products' AS table_name, product_id AS row_id, 'null_key' AS "check", 'craftsman' AS detail FROM craft_market_masters_products WHERE craftsman_name IS NULL OR craftsman_birthday IS NULL
UNION ALL
SELECT 'craft_market_masters_products', product_id, 'null_lookup', 'craftsman' FROM craft_market_masters_products WHERE craftsman_address IS NULL OR craftsman_email IS NULL
UNION ALL
SELECT 'craft_market_masters_products', product_id, 'null_key', 'product' FROM craft_market_masters_products WHERE product_name IS NULL OR product_description IS NULL OR product_type IS NULL
UNION ALL
SELECT 'craft_market_masters_products', product_id, 'null_lookup', 'product' FROM craft_market_masters_products WHERE product_price IS NULL
UNION ALL
SELECT 'craft_market_orders_customers' AS table_name, order_id AS row_id, 'null_key' AS "check", 'customer' AS detail FROM craft_market_orders_customers WHERE customer_name IS NULL OR customer_birthday IS NULL
UNION ALL
SELECT 'craft_market_orders_customers', order_id, 'null_lookup', 'customer' FROM craft_market_orders_customers WHERE customer_address IS NULL OR customer_email IS NULL
UNION ALL
SELECT 'craft_market_orders_customers', order_id, 'unknown_status', NULL FROM craft_market_orders_customers WHERE order_status IS NULL OR order_status NOT IN ('created', 'in progress', 'delivery', 'done')
UNION ALL
SELECT 'craft_market_orders_customers', order_id, 'completion_before_creation', NULL FROM craft_market_orders_customers WHERE order_completion_date < order_created_date
UNION ALL
SELECT 'craft_market_orders_customers', order_id, 'done_without_completion', NULL FROM craft_market_orders_customers WHERE order_status = 'done' AND order_completion_date IS NULL
UNION ALL
SELECT 'craft_market_orders_customers', order_id, 'open_with_completion', NULL FROM craft_market_orders_customers WHERE order_status IS NOT NULL AND order_status <> 'done' AND order_completion_date IS NOT NULL
UNION ALL
SELECT 'craft_market_craftsmans' AS table_name, craftsman_id AS row_id, 'null_key' AS "check", 'craftsman' AS detail FROM craft_market_craftsmans WHERE craftsman_name IS NULL OR craftsman_birthday IS NULL
UNION ALL
SELECT 'craft_market_craftsmans', craftsman_id, 'null_lookup', 'craftsman' FROM craft_market_craftsmans WHERE craftsman_address IS NULL OR craftsman_email IS NULL
UNION ALL
SELECT 'craft_market_customers' AS table_name, customer_id AS row_id, 'null_key' AS "check", 'customer' AS detail FROM craft_market_customers WHERE customer_name IS NULL OR customer_birthday IS NULL
UNION ALL
SELECT 'craft_market_customers', customer_id, 'null_lookup', 'customer' FROM craft_market_customers WHERE customer_address IS NULL OR customer_email IS NULL
UNION ALL
SELECT 'craft_market_orders', order_id, 'null_key', 'product' FROM craft_market_orders WHERE product_name IS NULL OR product_description IS NULL OR product_type IS NULL
UNION ALL
SELECT 'craft_market_orders', order_id, 'null_lookup', 'product' FROM craft_market_orders WHERE product_price IS NULL
UNION ALL
SELECT 'craft_market_orders', order_id, 'unknown_status', NULL FROM craft_market_orders WHERE order_status IS NULL OR order_status NOT IN ('created', 'in progress', 'delivery', 'done')
UNION ALL
SELECT 'craft_market_orders', order_id, 'completion_before_creation', NULL FROM craft_market_orders WHERE order_completion_date < order_created_date
UNION ALL
SELECT 'craft_market_orders', order_id, 'done_without_completion', NULL FROM craft_market_orders WHERE order_status = 'done' AND order_completion_date IS NULL
UNION ALL
SELECT 'craft_market_orders', order_id, 'open_with_completion', NULL FROM craft_market_orders WHERE order_status IS NOT NULL AND order_status <> 'done' AND order_completion_date IS NOT NULL
