-- Daily totals and active employees by department.
SELECT doc_date AS production_date, department_name,
    count(*) AS orders_processed,
    sum(good)::BIGINT AS daily_production,
    sum(bad)::BIGINT AS daily_rejections,
    sum(total_value)::DECIMAL(22, 2) AS daily_revenue,
    count(DISTINCT emp_code) AS employees_active
FROM $measured_records
GROUP BY ALL
