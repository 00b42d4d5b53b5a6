-- Each table's rows numbered in the order of its first column.
SELECT table_name, code AS natural_key, rank() OVER (PARTITION BY table_name ORDER BY code) AS id
FROM $dimension_keys
WHERE table_name <> 'dim_departments'
UNION ALL
SELECT 'dim_departments', department_id::TEXT, rank() OVER (ORDER BY department_id)
FROM dim_departments
UNION ALL
SELECT 'production_records', record_id::TEXT, rank() OVER (ORDER BY record_id)
FROM production_records
