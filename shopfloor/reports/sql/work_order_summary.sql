-- One row per work order.
SELECT doc_num,
    count(*) AS records,
    min(doc_date) AS first_date,
    max(doc_date) AS last_date,
    (last_date - first_date)::INT AS lead_days,
    count(DISTINCT operation_code) AS operations,
    max(wo_qty) AS ordered_qty,
    sum(rejected_qty)::BIGINT AS total_rejected,
    last(department_name ORDER BY doc_date, record_id) AS last_department
FROM production_records
GROUP BY doc_num
