-- Output and rejects by the names of customer, item and operation, and by department.
SELECT cust_name, item_name, operation_name, department_name,
    sum(good)::BIGINT AS total_produced,
    sum(bad)::BIGINT AS total_rejected,
    avg(100 * bad / good) FILTER (good <> 0) AS avg_rejection_rate,
    count(*) AS total_orders
FROM $described_records
GROUP BY ALL
