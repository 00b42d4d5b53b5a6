-- Patterns of one to four non-null codes with at least twice the plant's share of critical records.
WITH graded AS (FROM $measured_records WHERE is_graded)
SELECT emp_code, machine_code, item_code, operation_code,
    count(*) AS records,
    count(*) FILTER (is_critical) AS critical_records,
    (count(*) FILTER (is_critical) * (SELECT count(*) FROM graded))
        / nullif(count(*) * (SELECT count(*) FROM graded WHERE is_critical), 0) AS lift
FROM graded
GROUP BY CUBE (emp_code, machine_code, item_code, operation_code)
HAVING records >= 20 AND lift >= 2
    AND list_count([emp_code, machine_code, item_code, operation_code])
        = 4 - bit_count(grouping(emp_code, machine_code, item_code, operation_code))
