-- Each machine's good and bad units per day.
SELECT machine_code, doc_date, sum(good) AS good, sum(bad) AS bad
FROM $measured_records
WHERE machine_code IS NOT NULL
GROUP BY ALL
