-- Working days, running cost and cost per good unit by known machine and month.
SELECT machine_code, month_start,
    count(DISTINCT doc_date) AS active_days,
    100 * active_days / day(last_day(month_start)) AS utilization_percent,
    sum(good)::BIGINT AS total_produced,
    (active_days * per_day_cost)::DECIMAL(12, 2) AS running_cost,
    if(total_produced > 0, running_cost::DOUBLE / total_produced, NULL) AS cost_per_unit
FROM $measured_records JOIN dim_machines USING (machine_code)
GROUP BY machine_code, month_start, per_day_cost
