-- Each member that a sound staging row names, with the attributes that the row gives it.
WITH sound AS MATERIALIZED $sound_staging,
mentions(table_name, member_key, member_name, buyer, per_day_cost, src_seq) AS (
    SELECT 'dim_customers', cust_code, cust_name, buyer, NULL::DECIMAL(10, 2), src_seq FROM sound
    UNION ALL SELECT 'dim_employees', emp_code, emp_name, NULL, NULL, src_seq FROM sound
    UNION ALL SELECT 'dim_items', item_code, item_name, NULL, NULL, src_seq FROM sound
    UNION ALL SELECT 'dim_machines', machine_code, NULL, NULL,
        try_cast(per_day_cost AS DECIMAL(10, 2)), src_seq FROM sound
    UNION ALL SELECT 'dim_operations', operation_code, operation_name, NULL, NULL, src_seq FROM sound
    UNION ALL SELECT 'dim_departments', department_name, NULL, NULL, NULL, src_seq FROM sound
),
numbered AS (
    SELECT src_seq, batch_id,
        if(is_record, count_if(is_record) OVER (ORDER BY src_seq), NULL)::BIGINT AS record_id
    FROM sound
)
SELECT * FROM mentions JOIN numbered USING (src_seq) WHERE member_key <> ''
