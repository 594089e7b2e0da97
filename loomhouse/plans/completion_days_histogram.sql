-- Facts per product type and weekly bin of completion days.
SELECT p.product_type, CAST(floor((o.order_completion_date - o.order_created_date) / 7.0) AS INTEGER) AS bin,
       count(*) AS facts
FROM f_orders o JOIN d_products p ON o.product_id = p.product_id
WHERE o.order_completion_date IS NOT NULL AND o.order_created_date IS NOT NULL
GROUP BY 1, 2
