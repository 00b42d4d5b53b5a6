-- Three quantities by day and by month.
SELECT if(grouping(doc_date) = 0, 'day', 'month') AS grain,
    coalesce(doc_date, month_start) AS period_start,
    sum(today_manufactured_qty)::BIGINT AS total_manufactured,
    sum(processed_qty)::BIGINT AS total_processed,
    sum(bad)::BIGINT AS total_rejected
FROM $measured_records
GROUP BY GROUPING SETS (doc_date, month_start)
