-- Product keys shared by several distinct candidates.
WITH c AS (SELECT 1 AS product_source, product_name, product_description, product_type, product_price, craftsman_id AS product_craftsmans FROM craft_market_wide UNION SELECT 2, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_masters_products UNION SELECT 3, product_name, product_description, product_type, product_price, craftsman_id FROM craft_market_orders), k AS (
    SELECT product_source, product_name, product_description, product_type, product_craftsmans, count(*) AS candidates
    FROM c WHERE product_source IS NOT NULL AND product_name IS NOT NULL AND product_description IS NOT NULL
      AND product_type IS NOT NULL AND product_craftsmans IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1)
SELECT k.*, EXISTS (SELECT 1 FROM d_products d WHERE d.product_source = k.product_source AND d.product_name = k.product_name
    AND d.product_description = k.product_description AND d.product_type = k.product_type
    AND d.product_craftsmans = k.product_craftsmans) AS in_target
FROM k
