-- Persons by exact name and birthday seen in two or more sources.
WITH r AS (
    SELECT 'craftsman' AS role, 1 AS s, craftsman_id AS id, craftsman_name AS name, craftsman_birthday AS birthday, craftsman_email AS email FROM craft_market_wide
    UNION ALL SELECT 'craftsman', 2, craftsman_id, craftsman_name, craftsman_birthday, craftsman_email FROM craft_market_masters_products
    UNION ALL SELECT 'craftsman', 3, craftsman_id, craftsman_name, craftsman_birthday, craftsman_email FROM craft_market_craftsmans
    UNION ALL SELECT 'customer', 1, customer_id, customer_name, customer_birthday, customer_email FROM craft_market_wide
    UNION ALL SELECT 'customer', 2, customer_id, customer_name, customer_birthday, customer_email FROM craft_market_orders_customers
    UNION ALL SELECT 'customer', 3, customer_id, customer_name, customer_birthday, customer_email FROM craft_market_customers)
SELECT role, name, birthday, CAST(count(DISTINCT s) AS INTEGER) AS sources,
       coalesce(list_sort(list(DISTINCT s || ':' || id) FILTER (WHERE id IS NOT NULL)), []) AS local_ids,
       count(DISTINCT email) AS emails
FROM r WHERE name IS NOT NULL AND birthday IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT s) >= 2
