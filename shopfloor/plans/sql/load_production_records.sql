-- The fact as loaded from staging alone.
SELECT * EXCLUDE (batch_id) FROM $staged_records
