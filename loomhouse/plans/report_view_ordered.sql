-- The stored datamart with its position in the default browsing order; ties go by the other columns.
SELECT *, row_number() OVER (ORDER BY report_period DESC NULLS LAST, craftsman_money DESC NULLS LAST,
                             craftsman_id ASC NULLS LAST, craftsman_name ASC NULLS LAST, craftsman_address ASC NULLS LAST, craftsman_birthday ASC NULLS LAST, craftsman_email ASC NULLS LAST, platform_money ASC NULLS LAST, count_order ASC NULLS LAST, avg_price_order ASC NULLS LAST, avg_age_customer ASC NULLS LAST, median_time_order_completed ASC NULLS LAST, top_product_category ASC NULLS LAST, count_order_created ASC NULLS LAST, count_order_in_progress ASC NULLS LAST, count_order_delivery ASC NULLS LAST, count_order_done ASC NULLS LAST, count_order_not_done ASC NULLS LAST) AS position
FROM craftsman_report_datamart
