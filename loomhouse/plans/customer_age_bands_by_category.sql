-- Facts per product type and customer age band, as of today.
WITH x AS (
    SELECT p.product_type, o.order_status, extract(year FROM age(current_date, cu.customer_birthday)) AS age
    FROM f_orders o JOIN d_craftsmans c ON o.craftsman_id = c.craftsman_id JOIN d_customers cu ON o.customer_id = cu.customer_id JOIN d_products p ON o.product_id = p.product_id
)
SELECT product_type,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
            ELSE '65+' END AS age_band,
       count(*) AS orders, count(CASE WHEN order_status = 'done' THEN 1 END) AS done_orders
FROM x GROUP BY 1, 2
