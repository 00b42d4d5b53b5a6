-- The staged records by customer, with each customer's last name and buyer.
SELECT cust_code, attributes[1] AS cust_name, attributes[2] AS buyer,
    count(*) AS records,
    sum(produced_qty)::BIGINT AS total_produced,
    sum(total_value)::DECIMAL(22, 2) AS total_value,
    max(doc_date) AS last_date
FROM $staged_records
LEFT JOIN (FROM $staged_members WHERE table_name = 'dim_customers') ON code = cust_code
GROUP BY ALL
