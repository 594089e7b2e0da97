-- Source order rows the fact load drops, with each failing lookup.
WITH x AS (SELECT 1 AS source_no, order_id AS source_order_id, craftsman_id AS k, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, customer_name, customer_address, customer_birthday, customer_email, product_name, product_description, product_price, order_created_date, order_completion_date, order_status FROM craft_market_wide
  UNION ALL SELECT 2, o.order_id, o.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email, c.product_name, c.product_description, c.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders_customers o LEFT JOIN craft_market_masters_products c ON o.craftsman_id = c.craftsman_id AND o.product_id = c.product_id
  UNION ALL SELECT 3, o.order_id, o.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email, o.product_name, o.product_description, o.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders o LEFT JOIN craft_market_craftsmans m ON o.craftsman_id = m.craftsman_id LEFT JOIN craft_market_customers u ON o.customer_id = u.customer_id), f AS (
SELECT source_no, source_order_id,
  NOT EXISTS (SELECT 1 FROM d_craftsmans d WHERE d.craftsman_name = x.craftsman_name AND d.craftsman_address = x.craftsman_address AND d.craftsman_birthday = x.craftsman_birthday AND d.craftsman_email = x.craftsman_email) AS missing_craftsman,
  NOT EXISTS (SELECT 1 FROM d_customers d WHERE d.customer_name = x.customer_name AND d.customer_address = x.customer_address AND d.customer_birthday = x.customer_birthday AND d.customer_email = x.customer_email) AS missing_customer,
  NOT EXISTS (SELECT 1 FROM d_products d WHERE d.product_source = x.source_no AND d.product_craftsmans = x.k AND d.product_name = x.product_name AND d.product_description = x.product_description AND d.product_price = x.product_price) AS missing_product
FROM x)
SELECT * FROM f WHERE missing_craftsman OR missing_customer OR missing_product
