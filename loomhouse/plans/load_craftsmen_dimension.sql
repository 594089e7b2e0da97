-- The craftsman dimension after the next load at midnight UTC today; inserted members have a NULL id here.
WITH c AS (
    SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans
    UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_masters_products
    UNION SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_wide),
m AS (
    SELECT d.craftsman_id, d.craftsman_name, d.craftsman_birthday,
           CASE WHEN d.craftsman_address <> c.craftsman_address THEN c.craftsman_address ELSE d.craftsman_address END AS craftsman_address,
           CASE WHEN d.craftsman_email <> c.craftsman_email THEN c.craftsman_email ELSE d.craftsman_email END AS craftsman_email,
           CASE WHEN d.craftsman_address <> c.craftsman_address OR d.craftsman_email <> c.craftsman_email
                THEN current_date::TIMESTAMP AT TIME ZONE 'UTC' ELSE d.load_dttm END AS load_dttm
    FROM d_craftsmans d JOIN c ON d.craftsman_name = c.craftsman_name AND d.craftsman_birthday = c.craftsman_birthday)
SELECT craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, load_dttm FROM m
UNION ALL
SELECT d.craftsman_id, d.craftsman_name, d.craftsman_address, d.craftsman_birthday, d.craftsman_email, d.load_dttm FROM d_craftsmans d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE d.craftsman_name = c.craftsman_name AND d.craftsman_birthday = c.craftsman_birthday)
UNION ALL
SELECT NULL, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, current_date::TIMESTAMP AT TIME ZONE 'UTC' FROM c
WHERE NOT EXISTS (SELECT 1 FROM d_craftsmans d WHERE d.craftsman_name = c.craftsman_name AND d.craftsman_birthday = c.craftsman_birthday)
