-- The wide source after toggling craftsman 17's orders on the current date at price 700.
SELECT order_id, craftsman_id, order_created_date,
       CASE WHEN craftsman_id = 17 THEN (CASE WHEN order_status = 'done' THEN NULL ELSE current_date END)
            ELSE order_completion_date END AS order_completion_date,
       CASE WHEN craftsman_id = 17 THEN (CASE WHEN order_status = 'done' THEN 'delivery' ELSE 'done' END)
            ELSE order_status END AS order_status,
       CASE WHEN craftsman_id = 17 THEN CAST(700 AS DECIMAL(15,2)) ELSE product_price END AS product_price
FROM craft_market_wide
