-- Graded records and their value by month, department and grade.
SELECT month_start, department_name, quality_grade,
    count(*) AS records,
    sum(total_value)::DECIMAL(22, 2) AS total_value,
    100 * records / sum(records) OVER (PARTITION BY month_start, department_name) AS share_percent
FROM $measured_records
WHERE is_graded
GROUP BY month_start, department_name, quality_grade
