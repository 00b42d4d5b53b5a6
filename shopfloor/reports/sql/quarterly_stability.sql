-- The variation of each department's quarterly output and the slope of its rejection rate.
WITH quarters AS (
    SELECT department_name,
        date_diff('quarter', DATE '2000-01-01', quarter_start) AS elapsed,
        sum(good) AS output,
        100 * sum(bad) / nullif(sum(units), 0) AS rate
    FROM $measured_records
    WHERE department_name IS NOT NULL
    GROUP BY ALL
)
SELECT department_name,
    count(*) AS quarters,
    avg(output) AS mean_output,
    100 * stddev_samp(output) / nullif(mean_output, 0) AS variation_percent,
    if(count(rate) > 1, regr_slope(rate, elapsed), NULL) AS rate_trend
FROM quarters
GROUP BY department_name
