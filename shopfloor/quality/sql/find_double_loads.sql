-- Records equal to an earlier one in all but id and load time.
SELECT record_id,
    min(record_id) OVER equals AS original_id,
    count(*) OVER equals AS copies,
    created_at = arg_min(created_at, record_id) OVER equals AS same_load
FROM (
    SELECT record_id, created_at, row(*COLUMNS(* EXCLUDE (record_id, created_at))) AS booking
    FROM production_records
)
WINDOW equals AS (PARTITION BY booking)
QUALIFY record_id > original_id
