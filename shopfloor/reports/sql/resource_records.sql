-- Each measured record once for its employee and once for its machine.
SELECT 'employee' AS kind, emp_code AS code, * FROM $measured_records
UNION ALL
SELECT 'machine', machine_code, * FROM $measured_records
