-- Wastage by operation and machine, beside that of the whole operation.
WITH processes AS (
    SELECT operation_code, machine_code,
        sum(processed_qty)::BIGINT AS total_processed, sum(wastage)::BIGINT AS total_wastage
    FROM $measured_records
    GROUP BY ALL
)
SELECT *,
    if(total_processed > 0, 100 * total_wastage / total_processed, NULL) AS wastage_percent,
    CASE WHEN sum(total_processed) OVER operation > 0
        THEN 100 * sum(total_wastage) OVER operation / sum(total_processed) OVER operation
    END AS operation_wastage_percent
FROM processes
WINDOW operation AS (PARTITION BY operation_code)
