-- Output, rejects and rate by machine code.
WITH totals AS (
    SELECT machine_code, sum(good)::BIGINT AS total_produced, sum(bad)::BIGINT AS total_rejected
    FROM $measured_records
    GROUP BY ALL
)
FROM $totals_with_rate
