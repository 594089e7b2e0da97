-- Facts pointing to no dimension row, one row per missing dimension.
SELECT order_id, 'craftsman' AS missing FROM f_orders o
WHERE NOT EXISTS (SELECT 1 FROM d_craftsmans d WHERE d.craftsman_id = o.craftsman_id)
UNION ALL
SELECT order_id, 'customer' FROM f_orders o
WHERE NOT EXISTS (SELECT 1 FROM d_customers d WHERE d.customer_id = o.customer_id)
UNION ALL
SELECT order_id, 'product' FROM f_orders o
WHERE NOT EXISTS (SELECT 1 FROM d_products d WHERE d.product_id = o.product_id)
