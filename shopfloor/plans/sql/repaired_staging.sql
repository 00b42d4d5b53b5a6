-- Staging with its faulty rows repaired once: their dates, empty codes and missing names.
WITH members AS MATERIALIZED $staged_members,
typed AS (
    SELECT *, trim(regexp_replace(doc_date, '[\s\x0B\pZ]+', ' ', 'g'), ' ') AS tidy FROM raw_production
),
readable AS (
    WITH raw_production AS (SELECT * REPLACE (tidy AS doc_date), doc_date AS as_typed FROM typed)
    SELECT * REPLACE (as_typed AS doc_date),
        CASE
            WHEN regexp_full_match(tidy, '\d{5}') THEN DATE '1899-12-30' + tidy::INT
            WHEN regexp_full_match(tidy, '\d\d?/\d\d?/\d{4}') AND tidy NOT LIKE '%0000'
                THEN try_strptime(tidy, '%d/%m/%Y')::DATE
            WHEN regexp_full_match(tidy, '\d\d?-[A-Za-z]{3}-\d\d')
                THEN try_strptime(tidy[:-3] || '20' || tidy[-2:], '%d-%b-%Y')::DATE
            ELSE booking_day
        END AS day
    FROM $dated_staging
),
busiest AS (
    SELECT DISTINCT ON (doc_num, batch_id) doc_num, batch_id, day AS busiest_day
    FROM readable
    WHERE doc_num <> '' AND day IS NOT NULL
    GROUP BY doc_num, batch_id, day
    ORDER BY count(*) DESC, day DESC
),
names AS (SELECT map(list(table_name || ' ' || code), list(attributes[1])) AS stored FROM members)
SELECT * EXCLUDE (tidy, as_typed, is_record, booking_day, day, busiest_day, stored) REPLACE (
    if(doc_date <> '', coalesce(day::TEXT, busiest_day::TEXT, doc_date), doc_date) AS doc_date,
    nullif(cust_code, '') AS cust_code,
    nullif(emp_code, '') AS emp_code,
    nullif(item_code, '') AS item_code,
    nullif(machine_code, '') AS machine_code,
    nullif(operation_code, '') AS operation_code,
    coalesce(cust_name, stored['dim_customers ' || cust_code]) AS cust_name,
    coalesce(emp_name, stored['dim_employees ' || emp_code]) AS emp_name,
    coalesce(item_name, stored['dim_items ' || item_code]) AS item_name,
    coalesce(operation_name, stored['dim_operations ' || operation_code]) AS operation_name
)
FROM (SELECT *, (FROM names) AS stored FROM readable SEMI JOIN $validate_staging USING (src_seq))
LEFT JOIN busiest USING (doc_num, batch_id)
UNION ALL BY NAME
FROM raw_production ANTI JOIN $validate_staging USING (src_seq)
