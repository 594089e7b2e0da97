-- The load log with one more row stamped midnight UTC today.
SELECT load_dttm FROM load_dates_craftsman_report_datamart
UNION ALL SELECT current_date::TIMESTAMP AT TIME ZONE 'UTC'
