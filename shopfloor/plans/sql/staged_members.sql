-- Each dimension member that sound staging rows mention, with its last attributes as text.
WITH sound AS MATERIALIZED $sound_staging,
mentions(table_name, code, attributes, src_seq) AS (
    SELECT 'dim_customers', cust_code, [cust_name, buyer], src_seq FROM sound
    UNION ALL SELECT 'dim_employees', emp_code, [emp_name], src_seq FROM sound
    UNION ALL SELECT 'dim_items', item_code, [item_name], src_seq FROM sound
    UNION ALL SELECT 'dim_machines', machine_code, [per_day_cost::TEXT], src_seq FROM sound
    UNION ALL SELECT 'dim_operations', operation_code, [operation_name], src_seq FROM sound
    UNION ALL SELECT 'dim_departments', department_name, [], src_seq FROM sound
)
SELECT table_name, code, arg_max(attributes, src_seq) AS attributes
FROM mentions
WHERE code <> ''
GROUP BY ALL
