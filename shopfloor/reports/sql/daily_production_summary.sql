-- Daily totals by customer code and department.
SELECT doc_date AS production_date, cust_code, department_name,
    count(*) AS total_records,
    sum(good)::BIGINT AS total_produced,
    sum(bad)::BIGINT AS total_rejected,
    sum(today_manufactured_qty)::BIGINT AS daily_manufactured,
    sum(total_value)::DECIMAL(22, 2) AS total_value,
    avg(total_value) AS avg_value
FROM $measured_records
GROUP BY ALL
