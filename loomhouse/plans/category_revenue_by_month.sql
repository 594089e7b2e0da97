-- Per product type and month: facts, done facts and done revenue.
SELECT p.product_type, strftime(o.order_created_date, '%Y-%m') AS report_period,
       count(*) AS orders, count(CASE WHEN o.order_status = 'done' THEN 1 END) AS done_orders,
       CAST(sum(CASE WHEN o.order_status = 'done' THEN p.product_price ELSE 0 END) AS DECIMAL(25,2)) AS revenue
FROM f_orders o JOIN d_craftsmans c ON o.craftsman_id = c.craftsman_id JOIN d_customers cu ON o.customer_id = cu.customer_id JOIN d_products p ON o.product_id = p.product_id
GROUP BY 1, 2
