-- Per dimension: candidates inserted, members updated, unchanged and without a source.
WITH cc AS (SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_masters_products UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_wide), cu AS (SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_orders_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide), pc AS (SELECT 1 AS product_source, product_name, product_description, product_type, product_price, craftsman_id AS product_craftsmans FROM craft_market_wide UNION SELECT 2, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_masters_products UNION SELECT 3, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_orders),
cm AS (SELECT d.craftsman_id AS id, bool_or(coalesce(d.craftsman_address <> c.craftsman_address, false) OR coalesce(d.craftsman_email <> c.craftsman_email, false)) AS ch
       FROM d_craftsmans d JOIN cc c ON d.craftsman_name = c.craftsman_name AND d.craftsman_birthday = c.craftsman_birthday GROUP BY 1),
um AS (SELECT d.customer_id AS id, bool_or(coalesce(d.customer_address <> c.customer_address, false) OR coalesce(d.customer_email <> c.customer_email, false)) AS ch
       FROM d_customers d JOIN cu c ON d.customer_name = c.customer_name AND d.customer_birthday = c.customer_birthday GROUP BY 1),
pm AS (SELECT d.product_id AS id, bool_or(coalesce(d.product_price <> c.product_price, false)) AS ch FROM d_products d JOIN pc c ON d.product_source = c.product_source AND d.product_name = c.product_name AND d.product_description = c.product_description AND d.product_type = c.product_type AND d.product_craftsmans = c.product_craftsmans GROUP BY 1)
SELECT 'd_craftsmans' AS table_name,
  (SELECT count(*) FROM cc c WHERE NOT EXISTS (SELECT 1 FROM d_craftsmans d WHERE d.craftsman_name = c.craftsman_name AND d.craftsman_birthday = c.craftsman_birthday)) AS inserted,
  (SELECT count(*) FROM cm WHERE ch) AS updated, (SELECT count(*) FROM cm WHERE NOT ch) AS unchanged,
  (SELECT count(*) FROM d_craftsmans d WHERE d.craftsman_id NOT IN (SELECT id FROM cm)) AS target_only
UNION ALL SELECT 'd_customers',
  (SELECT count(*) FROM cu c WHERE NOT EXISTS (SELECT 1 FROM d_customers d WHERE d.customer_name = c.customer_name AND d.customer_birthday = c.customer_birthday)),
  (SELECT count(*) FROM um WHERE ch), (SELECT count(*) FROM um WHERE NOT ch),
  (SELECT count(*) FROM d_customers d WHERE d.customer_id NOT IN (SELECT id FROM um))
UNION ALL SELECT 'd_products',
  (SELECT count(*) FROM pc c WHERE NOT EXISTS (SELECT 1 FROM d_products d WHERE d.product_source = c.product_source AND d.product_name = c.product_name AND d.product_description = c.product_description AND d.product_type = c.product_type AND d.product_craftsmans = c.product_craftsmans)),
  (SELECT count(*) FROM pm WHERE ch), (SELECT count(*) FROM pm WHERE NOT ch),
  (SELECT count(*) FROM d_products d WHERE d.product_id NOT IN (SELECT id FROM pm))
