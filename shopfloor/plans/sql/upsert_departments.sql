-- The stored departments, then the new names numbered alphabetically after the highest id.
SELECT *, 'unchanged' AS outcome FROM dim_departments
UNION ALL
SELECT
    (SELECT coalesce(max(department_id), 0) FROM dim_departments)
        + row_number() OVER (ORDER BY department_name),
    department_name,
    'inserted'
FROM (
    SELECT department_name FROM raw_production WHERE length(department_name) BETWEEN 1 AND 100
    EXCEPT SELECT department_name FROM dim_departments
)
