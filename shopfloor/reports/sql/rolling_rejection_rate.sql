-- Each machine's pooled rate over the 28 days up to each of its working days.
WITH totals AS (
    SELECT machine_code, doc_date,
        (sum(good) OVER four_weeks)::BIGINT AS total_produced,
        (sum(bad) OVER four_weeks)::BIGINT AS total_rejected
    FROM $machine_days
    WINDOW four_weeks AS (
        PARTITION BY machine_code ORDER BY doc_date RANGE INTERVAL 27 DAYS PRECEDING
    )
)
FROM $totals_with_rate
