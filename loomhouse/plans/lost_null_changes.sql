SELECT table_name, row_id, column_name, min(old_value) AS old_value, min(new_value) AS new_value
FROM (
-- Matched values moved to or from NULL by the source, which loads do not apply.
WITH cc AS (SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_masters_products UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_wide), cu AS (SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_orders_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide), pc AS (SELECT 1 AS product_source, product_name, product_description, product_type, product_price, craftsman_id AS product_craftsmans FROM craft_market_wide UNION SELECT 2, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_masters_products UNION SELECT 3, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_orders), s AS (SELECT DISTINCT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status FROM (SELECT x.source_no, x.source_order_id, p.product_id, dc.craftsman_id, dcu.customer_id, x.order_created_date, x.order_completion_date, x.order_status FROM (SELECT 1 AS source_no, order_id AS source_order_id, craftsman_id AS k, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, customer_name, customer_address, customer_birthday, customer_email, product_name, product_description, product_price, order_created_date, order_completion_date, order_status FROM craft_market_wide
  UNION ALL SELECT 2, o.order_id, o.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email, c.product_name, c.product_description, c.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders_customers o LEFT JOIN craft_market_masters_products c ON o.craftsman_id = c.craftsman_id AND o.product_id = c.product_id
  UNION ALL SELECT 3, o.order_id, o.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email, o.product_name, o.product_description, o.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders o LEFT JOIN craft_market_craftsmans m ON o.craftsman_id = m.craftsman_id LEFT JOIN craft_market_customers u ON o.customer_id = u.customer_id) x
JOIN d_craftsmans dc ON x.craftsman_name = dc.craftsman_name AND x.craftsman_address = dc.craftsman_address AND x.craftsman_birthday = dc.craftsman_birthday AND x.craftsman_email = dc.craftsman_email
JOIN d_customers dcu ON x.customer_name = dcu.customer_name AND x.customer_address = dcu.customer_address AND x.customer_birthday = dcu.customer_birthday AND x.customer_email = dcu.customer_email
JOIN d_products p ON p.product_source = x.source_no AND p.product_craftsmans = x.k AND p.product_name = x.product_name AND p.product_description = x.product_description AND p.product_price = x.product_price)),
fp AS (SELECT f.order_id, f.order_status AS os, s.order_status AS ns, f.order_completion_date AS od, s.order_completion_date AS nd
       FROM f_orders f JOIN s ON f.craftsman_id = s.craftsman_id AND f.customer_id = s.customer_id AND f.order_created_date = s.order_created_date AND f.product_id = s.product_id),
cp AS (SELECT d.craftsman_id AS id, d.craftsman_address AS oa, c.craftsman_address AS na, d.craftsman_email AS oe, c.craftsman_email AS ne
       FROM d_craftsmans d JOIN cc c ON d.craftsman_name = c.craftsman_name AND d.craftsman_birthday = c.craftsman_birthday),
up AS (SELECT d.customer_id AS id, d.customer_address AS oa, c.customer_address AS na, d.customer_email AS oe, c.customer_email AS ne
       FROM d_customers d JOIN cu c ON d.customer_name = c.customer_name AND d.customer_birthday = c.customer_birthday),
pp AS (SELECT d.product_id, d.product_price AS op, c.product_price AS np FROM d_products d JOIN pc c ON d.product_source = c.product_source AND d.product_name = c.product_name AND d.product_description = c.product_description AND d.product_type = c.product_type AND d.product_craftsmans = c.product_craftsmans)
SELECT 'f_orders' AS table_name, order_id AS row_id, 'order_status' AS column_name, os AS old_value, ns AS new_value FROM fp WHERE (os IS NULL) <> (ns IS NULL)
UNION ALL SELECT 'f_orders', order_id, 'order_completion_date', CAST(od AS VARCHAR), CAST(nd AS VARCHAR) FROM fp WHERE (od IS NULL) <> (nd IS NULL)
UNION ALL SELECT 'd_craftsmans', id, 'craftsman_address', oa, na FROM cp WHERE (oa IS NULL) <> (na IS NULL)
UNION ALL SELECT 'd_craftsmans', id, 'craftsman_email', oe, ne FROM cp WHERE (oe IS NULL) <> (ne IS NULL)
UNION ALL SELECT 'd_customers', id, 'customer_address', oa, na FROM up WHERE (oa IS NULL) <> (na IS NULL)
UNION ALL SELECT 'd_customers', id, 'customer_email', oe, ne FROM up WHERE (oe IS NULL) <> (ne IS NULL)
UNION ALL SELECT 'd_products', product_id, 'product_price', CAST(op AS VARCHAR), CAST(np AS VARCHAR) FROM pp WHERE (op IS NULL) <> (np IS NULL)
)
GROUP BY table_name, row_id, column_name
