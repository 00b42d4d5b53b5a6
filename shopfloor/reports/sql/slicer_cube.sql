-- The cards for every subset of category, quarter and department.
WITH counted AS (
    SELECT true AS by_category, *
    FROM $measured_records
    LEFT JOIN (SELECT DISTINCT * FROM item_categories WHERE category <> '') USING (item_code)
    UNION ALL BY NAME
    SELECT false AS by_category, * FROM $measured_records
)
SELECT by_category,
    grouping(quarter_start) = 0 AS by_quarter,
    grouping(department_name) = 0 AS by_department,
    category, quarter_start, department_name,
    count(*) AS records,
    sum(today_manufactured_qty)::BIGINT AS total_manufactured,
    sum(processed_qty)::BIGINT AS total_processed,
    sum(bad)::BIGINT AS total_rejected,
    sum(wastage)::BIGINT AS total_wastage
FROM counted
GROUP BY by_category, category, CUBE (quarter_start, department_name)
