-- Each faulty row after its repair, as a star shows it that is built from the repaired staging.
WITH faulty AS MATERIALIZED $validate_staging,
repaired AS MATERIALIZED $repaired_staging
FROM (
    WITH raw_production AS (FROM repaired),
    members AS MATERIALIZED $staged_members,
    records AS (
        SELECT src_seq, booking_day AS doc_date, cust_code,
            ifnull(total_value, 0)::DECIMAL(12, 2) AS total_value,
            customer.attributes[1] AS cust_name,
            customer.attributes[2] AS buyer,
            item.attributes[1] AS item_name
        FROM $sound_staging
        LEFT JOIN (FROM members WHERE table_name = 'dim_customers') customer ON customer.code = cust_code
        LEFT JOIN (FROM members WHERE table_name = 'dim_items') item ON item.code = item_code
        WHERE is_record
    )
    FROM $quarantine_staging LEFT JOIN records USING (src_seq)
)
SEMI JOIN faulty USING (src_seq)
