-- Days more than three standard deviations above their machine's mean rate.
SELECT machine_code, doc_date,
    100 * bad / (good + bad) AS daily_rate,
    avg(daily_rate) OVER machine AS mean_rate,
    mean_rate + 3 * stddev_samp(daily_rate) OVER machine AS upper_limit
FROM $machine_days
WHERE good + bad > 0
WINDOW machine AS (PARTITION BY machine_code)
QUALIFY count(*) OVER machine >= 20
    AND daily_rate > greatest(upper_limit, min(daily_rate) OVER machine)
