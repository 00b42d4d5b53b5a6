-- The dashboard's records over a star that is built from staging alone.
WITH members AS MATERIALIZED $staged_members,
dim_customers(cust_code, cust_name, buyer) AS (
    SELECT code, attributes[1], attributes[2] FROM members WHERE table_name = 'dim_customers'
),
dim_employees(emp_code, emp_name) AS (
    SELECT code, attributes[1] FROM members WHERE table_name = 'dim_employees'
),
dim_items(item_code, item_name) AS (
    SELECT code, attributes[1] FROM members WHERE table_name = 'dim_items'
),
dim_machines(machine_code, per_day_cost) AS (
    SELECT code, attributes[1]::DECIMAL(10, 2) FROM members WHERE table_name = 'dim_machines'
),
dim_operations(operation_code, operation_name) AS (
    SELECT code, attributes[1] FROM members WHERE table_name = 'dim_operations'
),
production_records AS $load_production_records
FROM $dashboard_records
