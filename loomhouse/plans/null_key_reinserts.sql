-- Distinct candidates per load with a NULL merge key.
SELECT 'd_craftsmans' AS table_name, count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_birthday IS NULL) AS rows_per_run FROM (SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_masters_products UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_wide)
UNION ALL SELECT 'd_customers', count(*) FILTER (WHERE customer_name IS NULL OR customer_birthday IS NULL) FROM (SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_orders_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide)
UNION ALL SELECT 'd_products', count(*) FILTER (WHERE product_source IS NULL OR product_name IS NULL OR product_description IS NULL OR product_type IS NULL OR product_craftsmans IS NULL) FROM (SELECT 1 AS product_source, product_name, product_description, product_type, product_price, craftsman_id AS product_craftsmans FROM craft_market_wide UNION SELECT 2, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_masters_products UNION SELECT 3, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_orders)
UNION ALL SELECT 'f_orders', count(*) FILTER (WHERE order_created_date IS NULL) FROM (SELECT DISTINCT * FROM (SELECT p.product_id, dc.craftsman_id, dcu.customer_id, x.order_created_date, x.order_completion_date, x.order_status FROM (
  SELECT 1 AS s, craftsman_id AS k, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, customer_name, customer_address, customer_birthday, customer_email, product_name, product_description, product_price, order_created_date, order_completion_date, order_status FROM craft_market_wide
  UNION ALL SELECT 2, o.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email, c.product_name, c.product_description, c.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders_customers o JOIN craft_market_masters_products c ON o.craftsman_id = c.craftsman_id AND o.product_id = c.product_id
  UNION ALL SELECT 3, o.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email, o.product_name, o.product_description, o.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders o JOIN craft_market_craftsmans m ON o.craftsman_id = m.craftsman_id JOIN craft_market_customers u ON o.customer_id = u.customer_id
) x
JOIN d_craftsmans dc ON x.craftsman_name = dc.craftsman_name AND x.craftsman_address = dc.craftsman_address AND x.craftsman_birthday = dc.craftsman_birthday AND x.craftsman_email = dc.craftsman_email
JOIN d_customers dcu ON x.customer_name = dcu.customer_name AND x.customer_address = dcu.customer_address AND x.customer_birthday = dcu.customer_birthday AND x.customer_email = dcu.customer_email
JOIN d_products p ON p.product_source = x.s AND p.product_craftsmans = x.k AND p.product_name = x.product_name AND p.product_description = x.product_description AND p.product_price = x.product_price))
