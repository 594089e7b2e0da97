-- Facts whose completion date contradicts their status.
SELECT order_id, 'done_without_completion' AS issue, order_status, order_completion_date
FROM f_orders WHERE order_status = 'done' AND order_completion_date IS NULL
UNION ALL
SELECT order_id, 'open_with_completion', order_status, order_completion_date
FROM f_orders WHERE order_status IS NOT NULL AND order_status <> 'done' AND order_completion_date IS NOT NULL
UNION ALL
SELECT order_id, 'completion_before_creation', order_status, order_completion_date
FROM f_orders WHERE order_completion_date < order_created_date
