-- Distinct tagged products with the number of source order rows showing each.
WITH r AS (
    SELECT 1 AS product_source, product_name, product_description, product_type, product_price, craftsman_id AS product_craftsmans, 1 AS o FROM craft_market_wide
    UNION ALL SELECT 2, product_name, product_description, product_type, product_price, craftsman_id, 0 FROM craft_market_masters_products
    UNION ALL SELECT 3, product_name, product_description, product_type, product_price, craftsman_id, 1 FROM craft_market_orders)
SELECT product_source, product_name, product_description, product_type, product_price, product_craftsmans, sum(o) AS order_rows
FROM r GROUP BY ALL
