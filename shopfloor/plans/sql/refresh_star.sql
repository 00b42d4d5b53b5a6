-- What loading staging changes in each stored table.
WITH stored(table_name, code, attributes) AS (
    SELECT 'dim_customers', cust_code, [cust_name, buyer] FROM dim_customers
    UNION ALL SELECT 'dim_employees', emp_code, [emp_name] FROM dim_employees
    UNION ALL SELECT 'dim_items', item_code, [item_name] FROM dim_items
    UNION ALL SELECT 'dim_machines', machine_code, [per_day_cost::TEXT] FROM dim_machines
    UNION ALL SELECT 'dim_operations', operation_code, [operation_name] FROM dim_operations
    UNION ALL SELECT 'dim_departments', department_name, [] FROM dim_departments
    UNION ALL SELECT 'production_records', NULL, [] FROM production_records
),
staged AS (
    FROM $staged_members
    UNION ALL SELECT 'production_records', NULL, [] FROM $staged_records
),
merged AS (
    SELECT table_name, stored.attributes AS was, staged.attributes AS becomes
    FROM stored FULL JOIN staged USING (table_name, code)
)
SELECT table_name,
    count(was) AS rows_before,
    count(becomes) FILTER (was IS NULL) AS inserted,
    count(was) FILTER (becomes IS NOT NULL AND becomes IS DISTINCT FROM was) AS updated,
    rows_before + inserted AS rows_after
FROM $star_table_names LEFT JOIN merged USING (table_name)
GROUP BY table_name
