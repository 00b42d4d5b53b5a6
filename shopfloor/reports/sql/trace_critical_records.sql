-- Each critical record with the one before it in its work order.
SELECT record_id, doc_num, doc_date, rejected_qty,
    lag(record_id) OVER bookings AS previous_record_id,
    lag(operation_code) OVER bookings AS previous_operation,
    lag(machine_code) OVER bookings AS previous_machine,
    lag(emp_code) OVER bookings AS previous_employee,
    (doc_date - lag(doc_date) OVER bookings)::INT AS days_since
FROM $measured_records
WINDOW bookings AS (PARTITION BY doc_num ORDER BY doc_date, record_id)
QUALIFY is_critical
