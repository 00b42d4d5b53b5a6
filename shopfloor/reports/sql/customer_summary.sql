-- Totals by the customer code on the records.
SELECT cust_code,
    count(*) AS total_orders,
    sum(good)::BIGINT AS total_production,
    sum(bad)::BIGINT AS total_rejected,
    sum(total_value)::DECIMAL(22, 2) AS total_business_value,
    avg(total_value) AS avg_order_value
FROM $measured_records
GROUP BY ALL
