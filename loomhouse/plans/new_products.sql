-- Product candidates the next load inserts as new members.
WITH c AS (SELECT 1 AS product_source, product_name, product_description, product_type, product_price, craftsman_id AS product_craftsmans FROM craft_market_wide UNION SELECT 2, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_masters_products UNION SELECT 3, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_orders)
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM d_products d WHERE d.product_source = c.product_source AND d.product_name = c.product_name AND d.product_description = c.product_description AND d.product_type = c.product_type AND d.product_craftsmans = c.product_craftsmans)
