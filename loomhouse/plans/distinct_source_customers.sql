-- Distinct customer tuples with the sources and local ids showing each.
WITH r AS (
    SELECT 1 AS s, customer_id AS id, customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide
    UNION ALL SELECT 2, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM craft_market_orders_customers
    UNION ALL SELECT 3, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers)
SELECT customer_name, customer_address, customer_birthday, customer_email,
       bool_or(s = 1) AS in_source1, bool_or(s = 2) AS in_source2, bool_or(s = 3) AS in_source3,
       coalesce(list(DISTINCT id) FILTER (WHERE id IS NOT NULL), []) AS local_ids
FROM r GROUP BY ALL
