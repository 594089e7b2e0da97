-- Per craftsman and month: mean completed customer age per order, as of today.
SELECT o.craftsman_id, strftime(o.order_created_date, '%Y-%m') AS report_period,
       CAST(avg(extract(year FROM age(current_date, cu.customer_birthday))) AS DOUBLE) AS avg_age_customer
FROM f_orders o JOIN d_craftsmans c ON o.craftsman_id = c.craftsman_id JOIN d_customers cu ON o.customer_id = cu.customer_id JOIN d_products p ON o.product_id = p.product_id
GROUP BY 1, 2
