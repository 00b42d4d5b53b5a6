-- Monthly figures without and with the records loaded from the sixth of the next month on.
SELECT month_start, department_name,
    count(*) AS records,
    count(*) FILTER (late) AS late_records,
    sum(if(late, 0, good))::BIGINT AS produced_at_close,
    sum(if(late, 0, bad))::BIGINT AS rejected_at_close,
    sum(good)::BIGINT AS produced_now,
    sum(bad)::BIGINT AS rejected_now
FROM (
    SELECT *, created_at >= month_start + INTERVAL '1 month 5 days' AS late FROM $measured_records
)
GROUP BY ALL
