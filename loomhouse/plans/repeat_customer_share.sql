-- Per craftsman: customers, repeat customers and the share of facts they made.
WITH pc AS (SELECT craftsman_id, customer_id, count(*) AS n FROM f_orders GROUP BY 1, 2)
SELECT craftsman_id, count(*) AS customers, count(CASE WHEN n >= 2 THEN 1 END) AS repeat_customers,
       CAST(sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS DOUBLE) / sum(n) AS repeat_order_share
FROM pc GROUP BY 1
