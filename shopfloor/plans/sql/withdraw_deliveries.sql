-- The members and their records in a star without the lowest and the highest batch.
SELECT table_name, member_key,
    arg_max_null(member_name, src_seq) AS member_name,
    arg_max_null(buyer, src_seq) AS buyer,
    arg_max_null(per_day_cost, src_seq) AS per_day_cost,
    count(record_id) AS records,
    max(record_id) AS last_record_id
FROM $staged_mentions
WHERE batch_id > (SELECT min(batch_id) FROM raw_production)
    AND batch_id < (SELECT max(batch_id) FROM raw_production)
GROUP BY table_name, member_key
