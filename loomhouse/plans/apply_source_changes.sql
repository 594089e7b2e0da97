-- The changed wide table and source 3 orders of the manual reload check, tagged by table.
SELECT 'craft_market_wide' AS table_name, order_id, craftsman_id, product_id, order_created_date,
       CASE WHEN craftsman_id = 17 THEN (CASE WHEN order_status = 'done' THEN NULL ELSE current_date END)
            ELSE order_completion_date END AS order_completion_date,
       CASE WHEN craftsman_id = 17 THEN (CASE WHEN order_status = 'done' THEN 'delivery' ELSE 'done' END)
            ELSE order_status END AS order_status,
       CASE WHEN craftsman_id = 17 THEN CAST(700 AS DECIMAL(15,2)) ELSE product_price END AS product_price
FROM craft_market_wide
UNION ALL
SELECT 'craft_market_orders', order_id, craftsman_id, product_id, order_created_date, order_completion_date,
       order_status, product_price FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', coalesce(max(order_id), 0) + 1, 999, coalesce(max(product_id), 0) + 1,
       DATE '2024-10-03', DATE '2024-10-14', 'done', CAST(20 AS DECIMAL(15,2)) FROM craft_market_orders
