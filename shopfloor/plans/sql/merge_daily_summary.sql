-- The daily summary rebuilt over stored and staged records, with where each group's came from.
WITH both_loads AS (
    SELECT *, false AS is_new FROM production_records
    UNION ALL BY NAME SELECT *, true AS is_new FROM $load_production_records
),
outcomes AS (
    SELECT (doc_date, cust_code, department_name) AS summary_key,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM both_loads
    GROUP BY ALL
)
SELECT summary.*, outcome
FROM (WITH production_records AS (FROM both_loads) FROM $daily_production_summary) AS summary
JOIN outcomes ON summary_key IS NOT DISTINCT FROM (production_date, cust_code, department_name)
