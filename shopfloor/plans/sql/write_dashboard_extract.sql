-- Control totals of the dashboard's records per quarter.
SELECT production_year,
    quarter(doc_date)::INT AS production_quarter,
    count(*) AS records,
    count(DISTINCT cust_name) AS customer_names,
    count(DISTINCT item_name) AS item_names,
    sum(produced_qty)::BIGINT AS total_produced,
    sum(total_value)::DECIMAL(22, 2) AS total_value
FROM $dashboard_records
GROUP BY ALL
