-- Monthly totals, with the mean value rounded in whole cents.
WITH months AS (
    SELECT month_start,
        count(*) AS total_operations,
        sum(good)::BIGINT AS total_produced,
        sum(bad)::BIGINT AS total_rejected,
        sum(total_value)::DECIMAL(22, 2) AS monthly_revenue,
        (monthly_revenue * 100)::HUGEINT AS cents
    FROM $measured_records
    GROUP BY month_start
)
SELECT year(month_start)::INT AS year,
    month(month_start)::INT AS month,
    strftime(month_start, '%B') AS month_name,
    * EXCLUDE (month_start, cents),
    ((sign(cents) * ((2 * abs(cents) + total_operations) // (2 * total_operations)))::BIGINT
        * 0.01)::DECIMAL(12, 2) AS avg_order_value
FROM months
