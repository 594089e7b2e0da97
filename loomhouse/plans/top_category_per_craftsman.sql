-- Each craftsman's most ordered type; ties go to the smallest type, NULL last.
WITH cat AS (
    SELECT o.craftsman_id, p.product_type, count(*) AS orders
    FROM f_orders o JOIN d_products p ON o.product_id = p.product_id GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY craftsman_id ORDER BY orders DESC, product_type ASC NULLS LAST) AS rn,
           count(*) FILTER (WHERE orders = max_orders) OVER (PARTITION BY craftsman_id) AS ties
    FROM (SELECT *, max(orders) OVER (PARTITION BY craftsman_id) AS max_orders FROM cat)
)
SELECT craftsman_id, product_type AS top_product_category, orders, ties > 1 AS tied FROM r WHERE rn = 1
