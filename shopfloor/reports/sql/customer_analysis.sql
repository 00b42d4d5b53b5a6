-- Every known customer's business. One without records counts as one order.
SELECT any_value(cust_name) AS cust_name,
    any_value(buyer) AS buyer,
    greatest(count(record_id), 1) AS total_orders,
    sum(total_value)::DECIMAL(22, 2) AS total_revenue,
    sum(good)::BIGINT AS total_units,
    ifnull(avg(bad_per_good), 0) AS avg_rejection_rate,
    max(doc_date) AS last_order_date,
    count(DISTINCT item_code) AS unique_items_ordered
FROM dim_customers LEFT JOIN $measured_records USING (cust_code)
GROUP BY cust_code
