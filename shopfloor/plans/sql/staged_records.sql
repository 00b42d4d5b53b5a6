-- The sound staging records in the fact's form, with their batch.
SELECT row_number() OVER (ORDER BY src_seq) AS record_id,
    doc_num,
    booking_day AS doc_date,
    COLUMNS('_code|department_name|designer|delivery_period'),
    ifnull(COLUMNS('(.*_qty)'), 0)::INT AS '\1',
    ifnull(total_value, 0)::DECIMAL(12, 2) AS total_value,
    repeat_flag IS NOT DISTINCT FROM 1 AS repeat_order,
    batch_id
FROM $sound_staging
WHERE is_record
