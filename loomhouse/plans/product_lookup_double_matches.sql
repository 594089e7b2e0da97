-- Source products the order lookup resolves to two or more members.
WITH c AS (SELECT 1 AS product_source, product_name, product_description, product_type, product_price, craftsman_id AS product_craftsmans FROM craft_market_wide UNION SELECT 2, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_masters_products UNION SELECT 3, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_orders)
SELECT c.product_source, c.product_name, c.product_description, c.product_type, c.product_price, c.product_craftsmans,
       count(*) AS matches, list(d.product_id) AS product_ids
FROM c JOIN d_products d ON d.product_source = c.product_source AND d.product_craftsmans = c.product_craftsmans
  AND d.product_name = c.product_name AND d.product_description = c.product_description AND d.product_price = c.product_price
GROUP BY ALL HAVING count(*) >= 2
