-- Each batch's account when one faulty row refuses all of it.
WITH checked AS (
    SELECT *, bool_and(outcome <> 'quarantined') OVER (PARTITION BY batch_id) AS loads
    FROM raw_production JOIN $quarantine_staging USING (src_seq)
)
SELECT batch_id,
    count(*) AS staged_rows,
    count(reasons) AS faulty_rows,
    if(loads, 'loaded', 'refused') AS status,
    count(*) FILTER (loads AND outcome = 'record') AS records_loaded,
    count(*) FILTER (loads AND outcome = 'dimensions_only') AS rows_skipped,
    ifnull(sum(total_value) FILTER (loads AND outcome = 'record'), 0)::DECIMAL(22, 2)
        AS value_loaded
FROM checked
GROUP BY batch_id, loads
