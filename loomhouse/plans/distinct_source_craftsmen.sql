-- Distinct craftsman tuples with the sources and local ids showing each.
WITH r AS (
    SELECT 1 AS s, craftsman_id AS id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_wide
    UNION ALL SELECT 2, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_masters_products
    UNION ALL SELECT 3, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craft_market_craftsmans)
SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
       bool_or(s = 1) AS in_source1, bool_or(s = 2) AS in_source2, bool_or(s = 3) AS in_source3,
       coalesce(list(DISTINCT id) FILTER (WHERE id IS NOT NULL), []) AS local_ids
FROM r GROUP BY ALL
