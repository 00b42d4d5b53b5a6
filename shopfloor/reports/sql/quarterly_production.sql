-- Quarterly totals with the change in output from the calendar quarter before.
WITH totals AS (
    SELECT quarter_start,
        sum(today_manufactured_qty)::BIGINT AS total_manufactured,
        sum(good)::BIGINT AS total_produced,
        sum(bad)::BIGINT AS total_rejected
    FROM $measured_records
    GROUP BY ALL
)
SELECT this.*,
    100 * (this.total_produced - earlier.total_produced) / nullif(earlier.total_produced, 0)
        AS change_percent
FROM $totals_with_rate AS this
LEFT JOIN totals AS earlier ON earlier.quarter_start + INTERVAL 3 MONTHS = this.quarter_start
