-- Output, rejects and rate by employee code.
WITH totals AS (
    SELECT emp_code, emp_name,
        sum(good)::BIGINT AS total_produced, sum(bad)::BIGINT AS total_rejected
    FROM $described_records
    GROUP BY ALL
)
FROM $totals_with_rate
