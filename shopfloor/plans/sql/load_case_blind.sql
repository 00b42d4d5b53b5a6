-- The members after a load whose keys ignore case, with the records that it added to each.
WITH stored(table_name, member_key, member_name, buyer, per_day_cost) AS (
    SELECT 'dim_customers', cust_code, cust_name, buyer, NULL::DECIMAL(10, 2) FROM dim_customers
    UNION ALL SELECT 'dim_employees', emp_code, emp_name, NULL, NULL FROM dim_employees
    UNION ALL SELECT 'dim_items', item_code, item_name, NULL, NULL FROM dim_items
    UNION ALL SELECT 'dim_machines', machine_code, NULL, NULL, per_day_cost FROM dim_machines
    UNION ALL SELECT 'dim_operations', operation_code, operation_name, NULL, NULL FROM dim_operations
    UNION ALL SELECT 'dim_departments', department_name, NULL, NULL, NULL FROM dim_departments
),
spellings AS (
    SELECT table_name, lower(member_key) AS folded, min(member_key) AS spelling
    FROM stored
    GROUP BY ALL
),
staged AS (
    SELECT table_name,
        coalesce(min(spelling), arg_min(member_key, src_seq)) AS member_key,
        arg_max_null(member_name, src_seq) AS member_name,
        arg_max_null(buyer, src_seq) AS buyer,
        arg_max_null(per_day_cost, src_seq) AS per_day_cost,
        count(record_id) AS new_records
    FROM (SELECT *, lower(member_key) AS folded FROM $staged_mentions)
    LEFT JOIN spellings USING (table_name, folded)
    GROUP BY table_name, folded
)
FROM staged
UNION ALL SELECT *, 0 FROM stored ANTI JOIN staged USING (table_name, member_key)
