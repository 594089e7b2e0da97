-- Craftsman candidates the next load inserts as new members.
WITH c AS (SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_masters_products UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_wide)
SELECT c.*, (c.craftsman_name IS NULL OR c.craftsman_birthday IS NULL) AS null_key FROM c
WHERE NOT EXISTS (SELECT 1 FROM d_craftsmans d WHERE d.craftsman_name = c.craftsman_name AND d.craftsman_birthday = c.craftsman_birthday)
