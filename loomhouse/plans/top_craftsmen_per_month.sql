-- The ten craftsmen with the highest positive done revenue in each month.
WITH m AS (
    SELECT o.craftsman_id, strftime(o.order_created_date, '%Y-%m') AS report_period,
           CAST(sum(CASE WHEN o.order_status = 'done' THEN p.product_price ELSE 0 END) AS DECIMAL(25,2)) AS revenue
    FROM f_orders o JOIN d_craftsmans c ON o.craftsman_id = c.craftsman_id JOIN d_customers cu ON o.customer_id = cu.customer_id JOIN d_products p ON o.product_id = p.product_id
    WHERE o.order_created_date IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY report_period ORDER BY revenue DESC, craftsman_id) AS rank
    FROM m WHERE revenue > 0
)
SELECT report_period, CAST(rank AS INTEGER) AS rank, craftsman_id, revenue FROM r WHERE rank <= 10
