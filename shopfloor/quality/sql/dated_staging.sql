-- Staging rows with whether they are records, and the day that their date names.
SELECT *,
    coalesce(doc_num <> '' AND doc_date <> '', false) AS is_record,
    CASE
        WHEN doc_date LIKE '0000%' THEN NULL
        WHEN regexp_full_match(doc_date, '\d{4}-\d\d?-\d\d?( ([01]\d|2[0-3])(:[0-5]\d){2})?')
            THEN try_strptime(split_part(doc_date, ' ', 1), '%Y-%m-%d')
        WHEN regexp_full_match(doc_date, '\d{4}/\d\d?/\d\d?')
            THEN try_strptime(doc_date, '%Y/%m/%d')
        WHEN regexp_full_match(doc_date, '\d{8}') THEN try_strptime(doc_date, '%Y%m%d')
    END::DATE AS booking_day
FROM raw_production
