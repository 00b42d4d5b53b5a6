-- The size of each table of a star that is built from staging alone.
WITH written AS (
    SELECT table_name, if(table_name = 'dim_machines', attributes[1], NULL)::DECIMAL(22, 2) AS money
    FROM $staged_members
    UNION ALL SELECT 'production_records', total_value FROM $staged_records
    UNION ALL SELECT 'quarantine', NULL FROM (SELECT DISTINCT src_seq FROM $validate_staging)
)
SELECT table_name, count(written.table_name) AS row_count, sum(money)::DECIMAL(22, 2) AS amount
FROM (FROM $star_table_names UNION ALL SELECT 'quarantine') LEFT JOIN written USING (table_name)
GROUP BY table_name
