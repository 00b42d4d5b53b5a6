-- The dashboard's four cards.
SELECT sum(today_manufactured_qty)::BIGINT AS total_manufactured,
    sum(processed_qty)::BIGINT AS total_processed,
    sum(bad)::BIGINT AS total_rejected,
    sum(wastage)::BIGINT AS total_wastage
FROM $measured_records
