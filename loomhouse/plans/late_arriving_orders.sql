-- Orders created more than 30 days before the latest creation date of earlier-arrived rows.
WITH r AS (
    SELECT 1 AS source_no, order_id, order_created_date FROM craft_market_wide
    UNION ALL SELECT 2, order_id, order_created_date FROM craft_market_orders_customers
    UNION ALL SELECT 3, order_id, order_created_date FROM craft_market_orders),
m AS (SELECT *, max(order_created_date) OVER (PARTITION BY source_no ORDER BY order_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM r)
SELECT source_no, order_id, order_created_date, CAST(latest - order_created_date AS INTEGER) AS days_late
FROM m WHERE order_created_date IS NOT NULL AND latest - order_created_date > 30
