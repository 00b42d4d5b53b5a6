-- The stored fact followed by the staged records, numbered on from its highest id.
SELECT * EXCLUDE (created_at) FROM production_records
UNION ALL
SELECT * REPLACE (
    record_id + (SELECT ifnull(max(record_id), 0) FROM production_records) AS record_id
)
FROM $load_production_records
