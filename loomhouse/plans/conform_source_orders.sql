-- Every source order row in one order-level schema.
SELECT 1 AS source_no, order_id AS source_order_id, craftsman_id AS craftsman_local_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
       product_id AS product_local_id, product_name, product_description, product_type, product_price,
       customer_id AS customer_local_id, customer_name, customer_address, customer_birthday, customer_email,
       order_created_date, order_completion_date, order_status FROM craft_market_wide
UNION ALL
SELECT 2, o.order_id, o.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
       o.product_id, c.product_name, c.product_description, c.product_type, c.product_price,
       o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email,
       o.order_created_date, o.order_completion_date, o.order_status
FROM craft_market_orders_customers o LEFT JOIN craft_market_masters_products c ON o.craftsman_id = c.craftsman_id AND o.product_id = c.product_id
UNION ALL
SELECT 3, o.order_id, o.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       o.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email,
       o.order_created_date, o.order_completion_date, o.order_status
FROM craft_market_orders o LEFT JOIN craft_market_craftsmans m ON o.craftsman_id = m.craftsman_id
LEFT JOIN craft_market_customers u ON o.customer_id = u.customer_id
