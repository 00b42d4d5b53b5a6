-- Values of unique columns that stand on more than one row, or are null.
WITH keys(table_name, column_name, key_value) AS (
    FROM $dimension_keys
    UNION ALL SELECT 'dim_departments', 'department_id', department_id::TEXT FROM dim_departments
    UNION ALL SELECT 'production_records', 'record_id', record_id::TEXT FROM production_records
    UNION ALL SELECT 'raw_production', 'src_seq', src_seq::TEXT FROM raw_production
    UNION ALL SELECT 'export_lines', 'line_id', line_id::TEXT FROM export_lines
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1 OR key_value IS NULL
