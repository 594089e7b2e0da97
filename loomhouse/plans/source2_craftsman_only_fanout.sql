-- Catalogue rows each source 2 order meets on craftsman alone and on craftsman and product.
SELECT o.order_id, o.craftsman_id,
       (SELECT count(*) FROM craft_market_masters_products c WHERE c.craftsman_id = o.craftsman_id) AS catalogue_matches,
       (SELECT count(*) FROM craft_market_masters_products c WHERE c.craftsman_id = o.craftsman_id AND c.product_id = o.product_id) AS product_matches
FROM craft_market_orders_customers o
