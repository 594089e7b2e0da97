-- Members whose address or email the next load overwrites.
WITH c AS (SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_orders_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide)
SELECT d.customer_id, d.customer_address AS old_address,
       CASE WHEN d.customer_address <> c.customer_address THEN c.customer_address ELSE d.customer_address END AS new_address,
       d.customer_email AS old_email,
       CASE WHEN d.customer_email <> c.customer_email THEN c.customer_email ELSE d.customer_email END AS new_email
FROM d_customers d JOIN c ON d.customer_name = c.customer_name AND d.customer_birthday = c.customer_birthday
WHERE coalesce(d.customer_address <> c.customer_address, false) OR coalesce(d.customer_email <> c.customer_email, false)
