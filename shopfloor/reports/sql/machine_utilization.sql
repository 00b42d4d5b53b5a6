-- Workload and value by known machine and operation name.
SELECT known_machine AS machine_code, per_day_cost, operation_name,
    count(*) AS total_operations,
    sum(good)::BIGINT AS total_units_produced,
    sum(total_value)::DECIMAL(22, 2) AS total_value_generated,
    avg(good) AS avg_units_per_operation
FROM $described_records
GROUP BY ALL
