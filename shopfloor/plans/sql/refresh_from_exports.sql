-- The department report over the stored records and those in the exports.
WITH raw_production AS MATERIALIZED (
    SELECT line_id AS src_seq, NULL AS batch_id, * EXCLUDE (line_id) FROM $import_export_files
),
refreshed AS $append_production_records
FROM (WITH production_records AS (FROM refreshed) FROM $department_performance)
