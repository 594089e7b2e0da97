-- Customers by first purchase month and how many of them buy in each month since.
WITH f AS (SELECT DISTINCT customer_id, strftime(order_created_date, '%Y-%m') AS report_period
           FROM f_orders WHERE order_created_date IS NOT NULL),
first AS (SELECT customer_id, min(report_period) AS cohort FROM f GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM first GROUP BY 1),
active AS (SELECT cohort, report_period, count(*) AS active_customers FROM f JOIN first USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort, a.report_period, s.cohort_customers, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_customers AS retention
FROM active a JOIN sizes s USING (cohort)
