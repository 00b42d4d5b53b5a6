-- Every record with its attributes, ratios and calendar fields.
SELECT record_id, doc_num, doc_date, cust_name, buyer, emp_name, item_name,
    known_machine AS machine_code, per_day_cost AS machine_cost, operation_name,
    COLUMNS('department_name|designer|delivery_period|_qty|total_value|repeat_order'),
    bad_per_good AS rejection_rate_percent,
    efficiency AS production_efficiency_percent,
    if(total_qty > 0, total_value::DOUBLE / total_qty, 0) AS value_per_unit,
    year(doc_date)::INT AS production_year,
    month(doc_date)::INT AS production_month,
    strftime(doc_date, '%B') AS production_month_name,
    strftime(doc_date, '%A') AS production_day_name
FROM $described_records
