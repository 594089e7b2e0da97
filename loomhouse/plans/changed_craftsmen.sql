-- Members whose address or email the next load overwrites.
WITH c AS (SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_masters_products UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_wide)
SELECT d.craftsman_id, d.craftsman_address AS old_address,
       CASE WHEN d.craftsman_address <> c.craftsman_address THEN c.craftsman_address ELSE d.craftsman_address END AS new_address,
       d.craftsman_email AS old_email,
       CASE WHEN d.craftsman_email <> c.craftsman_email THEN c.craftsman_email ELSE d.craftsman_email END AS new_email
FROM d_craftsmans d JOIN c ON d.craftsman_name = c.craftsman_name AND d.craftsman_birthday = c.craftsman_birthday
WHERE coalesce(d.craftsman_address <> c.craftsman_address, false) OR coalesce(d.craftsman_email <> c.craftsman_email, false)
