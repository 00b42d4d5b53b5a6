-- The seven tables of the star.
SELECT unnest([
    'dim_customers', 'dim_employees', 'dim_items', 'dim_machines', 'dim_operations',
    'dim_departments', 'production_records'
]) AS table_name
