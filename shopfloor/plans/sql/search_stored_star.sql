-- The records of the three standing searches, with their members' names.
WITH named AS MATERIALIZED (
    FROM production_records
    LEFT JOIN dim_customers USING (cust_code)
    LEFT JOIN dim_employees USING (emp_code)
    LEFT JOIN dim_items USING (item_code)
    LEFT JOIN dim_machines USING (machine_code)
    LEFT JOIN dim_operations USING (operation_code)
),
found AS (
    SELECT 'operation' AS search_name, * FROM named
    WHERE doc_date BETWEEN '2024-03-01' AND '2024-03-31' AND operation_name = 'Trim'
    UNION ALL
    SELECT 'customer', * FROM named
    WHERE doc_date BETWEEN '2024-07-01' AND '2024-12-31'
        AND cust_name IN (SELECT cust_name FROM dim_customers WHERE cust_code = 'C00000001')
    UNION ALL
    SELECT 'work_orders', * FROM named
    WHERE doc_num IN (
        SELECT doc_num FROM production_records
        WHERE doc_date BETWEEN '2024-04-01' AND '2024-06-30'
            AND item_code IN ('MC026', 'MC027') AND rejected_qty > 0
    )
)
SELECT search_name, record_id, doc_num, doc_date, cust_name, emp_name, item_name, operation_name,
    machine_code, per_day_cost AS machine_cost, department_name, designer, produced_qty,
    rejected_qty, total_value
FROM found
