-- Every non-null code and department that a record refers to.
SELECT record_id, column_name, code
FROM production_records UNPIVOT (code FOR column_name IN (
    cust_code, emp_code, item_code, machine_code, operation_code, department_name
))
