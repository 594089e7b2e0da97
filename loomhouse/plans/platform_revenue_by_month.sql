-- Per month across craftsmen: done revenue, its shares, facts and active craftsmen.
SELECT strftime(o.order_created_date, '%Y-%m') AS report_period,
       CAST(sum(CASE WHEN o.order_status = 'done' THEN p.product_price ELSE 0 END) AS DECIMAL(25,2)) AS revenue,
       CAST(sum(CASE WHEN o.order_status = 'done' THEN p.product_price * 0.1 ELSE 0 END) AS DECIMAL(27,3)) AS platform_money,
       CAST(sum(CASE WHEN o.order_status = 'done' THEN p.product_price * 0.9 ELSE 0 END) AS DECIMAL(27,3)) AS craftsman_money,
       count(*) AS orders, count(DISTINCT o.craftsman_id) AS active_craftsmen
FROM f_orders o JOIN d_craftsmans c ON o.craftsman_id = c.craftsman_id JOIN d_customers cu ON o.customer_id = cu.customer_id JOIN d_products p ON o.product_id = p.product_id
GROUP BY 1
