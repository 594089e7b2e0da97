-- Person keys shared by several distinct candidates.
WITH c AS (SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_masters_products UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_wide), k AS (
    SELECT craftsman_name, craftsman_birthday, count(*) AS candidates FROM c
    WHERE craftsman_name IS NOT NULL AND craftsman_birthday IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
SELECT k.*, EXISTS (SELECT 1 FROM d_craftsmans d WHERE d.craftsman_name = k.craftsman_name AND d.craftsman_birthday = k.craftsman_birthday) AS in_target
FROM k
