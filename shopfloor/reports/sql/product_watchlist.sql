-- Monthly output, rejects and rate of the watched products.
WITH totals AS (
    SELECT item_code, month_start,
        sum(good)::BIGINT AS total_produced, sum(bad)::BIGINT AS total_rejected
    FROM $measured_records
    WHERE item_code IN ('MC026', 'MC027')
    GROUP BY ALL
)
FROM $totals_with_rate
