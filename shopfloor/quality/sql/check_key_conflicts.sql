-- Codes that are staged with more than one set of attributes.
WITH mentions(code_column, code, attributes, src_seq) AS (
    SELECT 'cust_code', cust_code, [cust_name, buyer], src_seq FROM raw_production
    UNION ALL SELECT 'emp_code', emp_code, [emp_name], src_seq FROM raw_production
    UNION ALL SELECT 'item_code', item_code, [item_name], src_seq FROM raw_production
    UNION ALL SELECT 'machine_code', machine_code, [per_day_cost::TEXT], src_seq FROM raw_production
    UNION ALL SELECT 'operation_code', operation_code, [operation_name], src_seq FROM raw_production
)
SELECT code_column, code, count(DISTINCT attributes) AS variants, count(*) AS staged_rows,
    max(src_seq) AS last_seq
FROM mentions
WHERE code <> ''
GROUP BY ALL
HAVING variants > 1
