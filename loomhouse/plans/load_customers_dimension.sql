-- The customer dimension after the next load at midnight UTC today; inserted members have a NULL id here.
WITH c AS (
    SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers
    UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_orders_customers
    UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide),
m AS (
    SELECT d.customer_id, d.customer_name, d.customer_birthday,
           CASE WHEN d.customer_address <> c.customer_address THEN c.customer_address ELSE d.customer_address END AS customer_address,
           CASE WHEN d.customer_email <> c.customer_email THEN c.customer_email ELSE d.customer_email END AS customer_email,
           CASE WHEN d.customer_address <> c.customer_address OR d.customer_email <> c.customer_email
                THEN current_date::TIMESTAMP AT TIME ZONE 'UTC' ELSE d.load_dttm END AS load_dttm
    FROM d_customers d JOIN c ON d.customer_name = c.customer_name AND d.customer_birthday = c.customer_birthday)
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, load_dttm FROM m
UNION ALL
SELECT d.customer_id, d.customer_name, d.customer_address, d.customer_birthday, d.customer_email, d.load_dttm FROM d_customers d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE d.customer_name = c.customer_name AND d.customer_birthday = c.customer_birthday)
UNION ALL
SELECT NULL, customer_name, customer_address, customer_birthday, customer_email, current_date::TIMESTAMP AT TIME ZONE 'UTC' FROM c
WHERE NOT EXISTS (SELECT 1 FROM d_customers d WHERE d.customer_name = c.customer_name AND d.customer_birthday = c.customer_birthday)
