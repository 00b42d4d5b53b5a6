-- The daily summary of all staged records.
WITH production_records AS $load_production_records
FROM $daily_production_summary
