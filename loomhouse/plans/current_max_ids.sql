-- The largest id per warehouse table and source 3 order column, 0 when none.
SELECT 'd_craftsmans' AS table_name, 'craftsman_id' AS column_name, coalesce(max(craftsman_id), 0) AS max_id FROM d_craftsmans
UNION ALL SELECT 'd_customers', 'customer_id', coalesce(max(customer_id), 0) FROM d_customers
UNION ALL SELECT 'd_products', 'product_id', coalesce(max(product_id), 0) FROM d_products
UNION ALL SELECT 'f_orders', 'order_id', coalesce(max(order_id), 0) FROM f_orders
UNION ALL SELECT 'craft_market_orders', 'product_id', coalesce(max(product_id), 0) FROM craft_market_orders
UNION ALL SELECT 'craft_market_orders', 'order_id', coalesce(max(order_id), 0) FROM craft_market_orders
