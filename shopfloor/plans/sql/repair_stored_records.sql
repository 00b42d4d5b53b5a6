-- Each record with its codes mended, and whether it is an orphan, a copy, mended or kept.
WITH members(table_name, column_name, member) AS $dimension_keys,
mends AS (
    SELECT record_id, used.column_name, if(count(member) = 1, min(member), NULL) AS replacement
    FROM $record_keys AS used
    LEFT JOIN members
        ON used.column_name = members.column_name AND lower(trim(code, ' ')) = lower(trim(member, ' '))
    WHERE used.column_name <> 'department_name'
    GROUP BY ALL
    HAVING count(*) FILTER (member = code) = 0
),
by_record AS (
    SELECT record_id, map(list(column_name), list(replacement)) AS mended,
        if(count(replacement) < count(*), 'orphan', 'mended') AS state
    FROM mends
    GROUP BY record_id
),
mended_records AS (
    SELECT * EXCLUDE (mended) REPLACE (
        coalesce(mended['cust_code'], cust_code) AS cust_code,
        coalesce(mended['emp_code'], emp_code) AS emp_code,
        coalesce(mended['item_code'], item_code) AS item_code,
        coalesce(mended['machine_code'], machine_code) AS machine_code,
        coalesce(mended['operation_code'], operation_code) AS operation_code
    )
    FROM production_records LEFT JOIN by_record USING (record_id)
),
compared AS (
    SELECT *, min(record_id) OVER (
        PARTITION BY doc_num, doc_date, cust_code, emp_code, item_code, machine_code, operation_code,
            department_name, designer, delivery_period, press_qty, processed_qty, produced_qty,
            rejected_qty, today_manufactured_qty, total_qty, wo_qty, total_value, repeat_order
    ) AS first_id
    FROM mended_records
)
SELECT record_id, cust_code, emp_code, item_code, machine_code, operation_code,
    CASE
        WHEN state = 'orphan' THEN state
        WHEN first_id < record_id THEN 'copy'
        ELSE coalesce(state, 'kept')
    END AS outcome,
    if(outcome = 'copy', first_id, NULL) AS original_id
FROM compared
