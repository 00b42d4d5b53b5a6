-- One row per staged value and rule that it breaks.
SELECT src_seq, test.* EXCLUDE (broken)
FROM (
    SELECT src_seq, unnest([
        ('doc_date', 'bad_date', is_record AND booking_day IS NULL),
        ('cust_code', 'empty_code', is_record AND cust_code = ''),
        ('emp_code', 'empty_code', is_record AND emp_code = ''),
        ('item_code', 'empty_code', is_record AND item_code = ''),
        ('machine_code', 'empty_code', is_record AND machine_code = ''),
        ('operation_code', 'empty_code', is_record AND operation_code = ''),
        ('press_qty', 'out_of_range', is_record AND press_qty NOT BETWEEN low AND high),
        ('processed_qty', 'out_of_range', is_record AND processed_qty NOT BETWEEN low AND high),
        ('produced_qty', 'out_of_range', is_record AND produced_qty NOT BETWEEN low AND high),
        ('rejected_qty', 'out_of_range', is_record AND rejected_qty NOT BETWEEN low AND high),
        ('today_manufactured_qty', 'out_of_range',
            is_record AND today_manufactured_qty NOT BETWEEN low AND high),
        ('total_qty', 'out_of_range', is_record AND total_qty NOT BETWEEN low AND high),
        ('wo_qty', 'out_of_range', is_record AND wo_qty NOT BETWEEN low AND high),
        ('total_value', 'out_of_range', is_record AND abs(total_value) >= 10_000_000_000),
        ('doc_num', 'too_long', is_record AND length(doc_num) > 50),
        ('designer', 'too_long', is_record AND length(designer) > 100),
        ('delivery_period', 'too_long', is_record AND length(delivery_period) > 50),
        ('cust_name', 'missing_name', cust_code <> '' AND cust_name IS NULL),
        ('emp_name', 'missing_name', emp_code <> '' AND emp_name IS NULL),
        ('item_name', 'missing_name', item_code <> '' AND item_name IS NULL),
        ('operation_name', 'missing_name', operation_code <> '' AND operation_name IS NULL),
        ('cust_name', 'too_long', cust_code <> '' AND length(cust_name) > 100),
        ('buyer', 'too_long', cust_code <> '' AND length(buyer) > 100),
        ('emp_name', 'too_long', emp_code <> '' AND length(emp_name) > 100),
        ('item_name', 'too_long', item_code <> '' AND length(item_name) > 200),
        ('operation_name', 'too_long', operation_code <> '' AND length(operation_name) > 100),
        ('per_day_cost', 'out_of_range', machine_code <> '' AND abs(per_day_cost) >= 100_000_000),
        ('cust_code', 'too_long', length(cust_code) > 20),
        ('emp_code', 'too_long', length(emp_code) > 20),
        ('item_code', 'too_long', length(item_code) > 50),
        ('machine_code', 'too_long', length(machine_code) > 50),
        ('operation_code', 'too_long', length(operation_code) > 50),
        ('department_name', 'too_long', length(department_name) > 100)
    ]::STRUCT(column_name VARCHAR, rule VARCHAR, broken BOOLEAN)[]) AS test
    FROM (SELECT *, -2_147_483_648 AS low, 2_147_483_647 AS high FROM $dated_staging)
)
WHERE test.broken
