-- The fact of one undisturbed load, by batch and month.
SELECT batch_id,
    date_trunc('month', doc_date)::DATE AS month_start,
    count(*) AS records,
    sum(produced_qty)::BIGINT AS total_produced,
    sum(rejected_qty)::BIGINT AS total_rejected,
    sum(total_value)::DECIMAL(22, 2) AS total_value
FROM $staged_records
GROUP BY ALL
