-- Orders per craftsman and product type over all time.
SELECT o.craftsman_id, p.product_type, count(*) AS orders
FROM f_orders o JOIN d_products p ON o.product_id = p.product_id
GROUP BY 1, 2
