-- Customer candidates the next load inserts as new members.
WITH c AS (SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_orders_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide)
SELECT c.*, (c.customer_name IS NULL OR c.customer_birthday IS NULL) AS null_key FROM c
WHERE NOT EXISTS (SELECT 1 FROM d_customers d WHERE d.customer_name = c.customer_name AND d.customer_birthday = c.customer_birthday)
