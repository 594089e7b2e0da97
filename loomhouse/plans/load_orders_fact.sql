-- The order fact after the next load at midnight UTC today; inserted facts have a NULL id here.
WITH s AS (SELECT DISTINCT * FROM (SELECT p.product_id, dc.craftsman_id, dcu.customer_id, x.order_created_date, x.order_completion_date, x.order_status FROM (
  SELECT 1 AS s, craftsman_id AS k, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, customer_name, customer_address, customer_birthday, customer_email, product_name, product_description, product_price, order_created_date, order_completion_date, order_status FROM craft_market_wide
  UNION ALL SELECT 2, o.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email, c.product_name, c.product_description, c.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders_customers o JOIN craft_market_masters_products c ON o.craftsman_id = c.craftsman_id AND o.product_id = c.product_id
  UNION ALL SELECT 3, o.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email, o.product_name, o.product_description, o.product_price, o.order_created_date, o.order_completion_date, o.order_status FROM craft_market_orders o JOIN craft_market_craftsmans m ON o.craftsman_id = m.craftsman_id JOIN craft_market_customers u ON o.customer_id = u.customer_id
) x
JOIN d_craftsmans dc ON x.craftsman_name = dc.craftsman_name AND x.craftsman_address = dc.craftsman_address AND x.craftsman_birthday = dc.craftsman_birthday AND x.craftsman_email = dc.craftsman_email
JOIN d_customers dcu ON x.customer_name = dcu.customer_name AND x.customer_address = dcu.customer_address AND x.customer_birthday = dcu.customer_birthday AND x.customer_email = dcu.customer_email
JOIN d_products p ON p.product_source = x.s AND p.product_craftsmans = x.k AND p.product_name = x.product_name AND p.product_description = x.product_description AND p.product_price = x.product_price))
SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date,
       CASE WHEN f.order_completion_date <> s.order_completion_date THEN s.order_completion_date ELSE f.order_completion_date END,
       CASE WHEN f.order_status <> s.order_status THEN s.order_status ELSE f.order_status END,
       CASE WHEN f.order_completion_date <> s.order_completion_date OR f.order_status <> s.order_status
            THEN current_date::TIMESTAMP AT TIME ZONE 'UTC' ELSE f.load_dttm END
FROM f_orders f JOIN s ON f.craftsman_id = s.craftsman_id AND f.customer_id = s.customer_id
  AND f.order_created_date = s.order_created_date AND f.product_id = s.product_id
UNION ALL
SELECT f.* FROM f_orders f WHERE NOT EXISTS (SELECT 1 FROM s WHERE f.craftsman_id = s.craftsman_id AND f.customer_id = s.customer_id
  AND f.order_created_date = s.order_created_date AND f.product_id = s.product_id)
UNION ALL
SELECT NULL, product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status,
       current_date::TIMESTAMP AT TIME ZONE 'UTC'
FROM s WHERE NOT EXISTS (SELECT 1 FROM f_orders f WHERE f.craftsman_id = s.craftsman_id AND f.customer_id = s.customer_id
  AND f.order_created_date = s.order_created_date AND f.product_id = s.product_id)
