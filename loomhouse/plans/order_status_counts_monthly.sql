-- Per craftsman and month: facts and facts per exact status.
SELECT o.craftsman_id, strftime(o.order_created_date, '%Y-%m') AS report_period,
       count(*) AS count_order,
       count(CASE WHEN o.order_status = 'created' THEN 1 END) AS count_order_created,
       count(CASE WHEN o.order_status = 'in progress' THEN 1 END) AS count_order_in_progress,
       count(CASE WHEN o.order_status = 'delivery' THEN 1 END) AS count_order_delivery,
       count(CASE WHEN o.order_status = 'done' THEN 1 END) AS count_order_done,
       count(CASE WHEN o.order_status <> 'done' THEN 1 END) AS count_order_not_done
FROM f_orders o JOIN d_craftsmans c ON o.craftsman_id = c.craftsman_id JOIN d_customers cu ON o.customer_id = cu.customer_id JOIN d_products p ON o.product_id = p.product_id
GROUP BY 1, 2
