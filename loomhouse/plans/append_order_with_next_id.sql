-- Source 3 orders plus the reload check's order with the next order and product ids.
SELECT order_id, product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status,
       product_name, product_description, product_type, product_price FROM craft_market_orders
UNION ALL
SELECT coalesce(max(order_id), 0) + 1, coalesce(max(product_id), 0) + 1, 999, 999, DATE '2024-10-03', DATE '2024-10-14',
       'done', 'tovar_2', 'super good tovar', 'clothes', CAST(20 AS DECIMAL(15,2)) FROM craft_market_orders
