-- Fact keys that two or more resolved source order rows merge into.
WITH r AS (SELECT x.source_no, x.source_order_id, p.product_id, dc.craftsman_id, dcu.customer_id, x.order_created_date, x.order_completion_date, x.order_status FROM (SELECT 1 AS source_no, order_id AS source_order_id, craftsman_id AS k, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, customer_name, customer_address, customer_birthday, customer_email, product_name, product_description, product_price, order_created_date, order_completion_date, order_status FROM craft_market_wide
  UNION ALL SELECT 2, o.order_id, o.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email, c.product_name, c.product_description, c.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders_customers o LEFT JOIN craft_market_masters_products c ON o.craftsman_id = c.craftsman_id AND o.product_id = c.product_id
  UNION ALL SELECT 3, o.order_id, o.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email, o.product_name, o.product_description, o.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders o LEFT JOIN craft_market_craftsmans m ON o.craftsman_id = m.craftsman_id LEFT JOIN craft_market_customers u ON o.customer_id = u.customer_id) x
JOIN d_craftsmans dc ON x.craftsman_name = dc.craftsman_name AND x.craftsman_address = dc.craftsman_address AND x.craftsman_birthday = dc.craftsman_birthday AND x.craftsman_email = dc.craftsman_email
JOIN d_customers dcu ON x.customer_name = dcu.customer_name AND x.customer_address = dcu.customer_address AND x.customer_birthday = dcu.customer_birthday AND x.customer_email = dcu.customer_email
JOIN d_products p ON p.product_source = x.source_no AND p.product_craftsmans = x.k AND p.product_name = x.product_name AND p.product_description = x.product_description AND p.product_price = x.product_price)
SELECT craftsman_id, customer_id, order_created_date, product_id,
       count(DISTINCT (source_no, source_order_id)) AS source_rows,
       count(DISTINCT (order_status, order_completion_date)) AS distinct_states
FROM r WHERE order_created_date IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT (source_no, source_order_id)) >= 2
