-- Person keys shared by several distinct candidates.
WITH c AS (SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_orders_customers UNION SELECT customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide), k AS (
    SELECT customer_name, customer_birthday, count(*) AS candidates FROM c
    WHERE customer_name IS NOT NULL AND customer_birthday IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
SELECT k.*, EXISTS (SELECT 1 FROM d_customers d WHERE d.customer_name = k.customer_name AND d.customer_birthday = k.customer_birthday) AS in_target
FROM k
