WITH orders AS (
    SELECT DISTINCT * EXCLUDE (source_order_id) FROM ({conformed})
), sides AS (
    SELECT source_no, strftime(order_created_date, '%Y-%m') AS report_period, 1 AS s, 0 AS w,
           CASE WHEN order_status = 'done' THEN product_price END AS price
    FROM orders
    UNION ALL
    SELECT p.product_source, strftime(f.order_created_date, '%Y-%m'), 0, 1,
           CASE WHEN f.order_status = 'done' THEN p.product_price END
    FROM f_orders f JOIN d_products p USING (product_id)
)
SELECT source_no, report_period, sum(s) AS source_orders, sum(w) AS warehouse_orders, sum(s - w) AS order_gap,
       coalesce(sum(price * s), 0) AS source_revenue, coalesce(sum(price * w), 0) AS warehouse_revenue,
       coalesce(sum(price * (s - w)), 0) AS revenue_gap
FROM sides GROUP BY ALL
