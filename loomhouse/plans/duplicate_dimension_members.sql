-- Dimension members sharing a business key (NULLs equal) with another member.
SELECT 'd_craftsmans' AS table_name, craftsman_id AS member_id,
       count(*) OVER (PARTITION BY craftsman_name, craftsman_birthday) AS group_size
FROM d_craftsmans QUALIFY group_size > 1
UNION ALL
SELECT 'd_customers', customer_id, count(*) OVER (PARTITION BY customer_name, customer_birthday) AS g
FROM d_customers QUALIFY g > 1
UNION ALL
SELECT 'd_products', product_id,
       count(*) OVER (PARTITION BY product_source, product_name, product_description, product_type,
                      product_craftsmans) AS g
FROM d_products QUALIFY g > 1
