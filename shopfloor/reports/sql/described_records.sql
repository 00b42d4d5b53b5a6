-- Each measured record with the attributes of its five codes.
FROM $measured_records
NATURAL LEFT JOIN dim_customers
NATURAL LEFT JOIN dim_employees
NATURAL LEFT JOIN dim_items
NATURAL LEFT JOIN (SELECT *, machine_code AS known_machine FROM dim_machines)
NATURAL LEFT JOIN dim_operations
