-- Each key in the spelling that came first among its case variants.
SELECT src_seq,
    arg_min(cust_code, src_seq) OVER (PARTITION BY lower(cust_code)) AS cust_code,
    arg_min(emp_code, src_seq) OVER (PARTITION BY lower(emp_code)) AS emp_code,
    arg_min(item_code, src_seq) OVER (PARTITION BY lower(item_code)) AS item_code,
    arg_min(machine_code, src_seq) OVER (PARTITION BY lower(machine_code)) AS machine_code,
    arg_min(operation_code, src_seq) OVER (PARTITION BY lower(operation_code)) AS operation_code,
    arg_min(department_name, src_seq) OVER (PARTITION BY lower(department_name)) AS department_name
FROM raw_production
