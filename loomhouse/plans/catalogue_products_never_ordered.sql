-- Catalogue rows that no source 2 order names.
SELECT product_id, craftsman_id, product_name, product_description, product_type, product_price
FROM craft_market_masters_products c
WHERE NOT EXISTS (SELECT 1 FROM craft_market_orders_customers o WHERE o.craftsman_id = c.craftsman_id AND o.product_id = c.product_id)
