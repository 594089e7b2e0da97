-- Source 2 and 3 orders whose local ids point nowhere in their own source.
SELECT 3 AS source_no, order_id, 'craftsman' AS reference, craftsman_id AS missing_id FROM craft_market_orders o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans c WHERE c.craftsman_id = o.craftsman_id)
UNION ALL SELECT 3, order_id, 'customer', customer_id FROM craft_market_orders o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 2, order_id, 'product', product_id FROM craft_market_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products c WHERE c.craftsman_id = o.craftsman_id AND c.product_id = o.product_id)
