-- The rate and grade of each record with output or rejects.
WITH totals AS (
    SELECT *, good AS total_produced, bad AS total_rejected FROM $measured_records WHERE is_graded
)
SELECT doc_date, cust_code, department_name, machine_code, operation_code,
    produced_qty, rejected_qty,
    if(units > 0, rejection_rate_percent, 0)::DECIMAL(14, 2) AS rejection_rate_percent,
    total_value, quality_grade
FROM $totals_with_rate
