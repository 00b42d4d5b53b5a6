-- The plant-wide key figures.
SELECT count(*) AS total_orders,
    count(DISTINCT cust_code) AS unique_customers,
    count(DISTINCT item_code) AS unique_items,
    count(DISTINCT emp_code) AS active_employees,
    sum(good)::BIGINT AS total_production,
    sum(bad)::BIGINT AS total_rejections,
    sum(total_value)::DECIMAL(22, 2) AS total_revenue,
    avg(bad_per_good) AS avg_rejection_rate,
    avg(efficiency) AS avg_efficiency
FROM $measured_records
