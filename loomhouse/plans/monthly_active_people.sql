-- Distinct active craftsmen and customers per month and first-time customers.
WITH a AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period,
           count(DISTINCT craftsman_id) AS craftsmen, count(DISTINCT customer_id) AS customers
    FROM f_orders WHERE order_created_date IS NOT NULL GROUP BY 1
), f AS (
    SELECT strftime(min(order_created_date), '%Y-%m') AS report_period
    FROM f_orders GROUP BY customer_id HAVING min(order_created_date) IS NOT NULL
), n AS (SELECT report_period, count(*) AS new_customers FROM f GROUP BY 1)
SELECT a.report_period, a.craftsmen, a.customers, coalesce(n.new_customers, 0) AS new_customers
FROM a LEFT JOIN n ON a.report_period = n.report_period
