-- The key of every member of the six dimensions.
SELECT 'dim_customers' AS table_name, 'cust_code' AS column_name, cust_code AS code
FROM dim_customers
UNION ALL SELECT 'dim_employees', 'emp_code', emp_code FROM dim_employees
UNION ALL SELECT 'dim_items', 'item_code', item_code FROM dim_items
UNION ALL SELECT 'dim_machines', 'machine_code', machine_code FROM dim_machines
UNION ALL SELECT 'dim_operations', 'operation_code', operation_code FROM dim_operations
UNION ALL SELECT 'dim_departments', 'department_name', department_name FROM dim_departments
