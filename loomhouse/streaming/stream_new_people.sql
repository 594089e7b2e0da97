-- Person records of the wide source missing from the dimensions, with the first order showing each.
WITH r AS (
    SELECT 'craftsman' AS role, craftsman_name AS name, craftsman_address AS address, craftsman_birthday AS birthday,
           craftsman_email AS email, order_id FROM craft_market_wide w
    WHERE NOT EXISTS (SELECT 1 FROM d_craftsmans d WHERE d.craftsman_name = w.craftsman_name AND d.craftsman_birthday = w.craftsman_birthday)
    UNION ALL
    SELECT 'customer', customer_name, customer_address, customer_birthday, customer_email, order_id FROM craft_market_wide w
    WHERE NOT EXISTS (SELECT 1 FROM d_customers d WHERE d.customer_name = w.customer_name AND d.customer_birthday = w.customer_birthday))
SELECT role, name, address, birthday, email, min(order_id) AS first_order_id FROM r GROUP BY ALL
