-- Daily totals and product variety by department and employee name.
SELECT doc_date AS production_date, department_name, emp_name,
    sum(good)::BIGINT AS daily_production,
    sum(bad)::BIGINT AS daily_rejections,
    sum(total_value)::DECIMAL(22, 2) AS daily_value,
    count(DISTINCT item_code) AS unique_items_produced
FROM $described_records
GROUP BY ALL
