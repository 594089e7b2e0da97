-- Per craftsman and month: continuous median of completion days.
SELECT o.craftsman_id, strftime(o.order_created_date, '%Y-%m') AS report_period,
       CAST(quantile_cont(o.order_completion_date - o.order_created_date, 0.5) AS DOUBLE) AS median_time_order_completed
FROM f_orders o JOIN d_craftsmans c ON o.craftsman_id = c.craftsman_id JOIN d_customers cu ON o.customer_id = cu.customer_id JOIN d_products p ON o.product_id = p.product_id
GROUP BY 1, 2
