-- One alert per critical record.
SELECT record_id, doc_num, doc_date, machine_code, emp_name, item_code, item_name,
    produced_qty, rejected_qty,
    (item_code IN ('MC026', 'MC027')) IS TRUE AS watched
FROM $described_records
WHERE is_critical
