-- Each department's volume, reach, pooled rejection rate and revenue.
WITH totals AS (
    SELECT department_name,
        count(*) AS total_operations,
        count(DISTINCT cust_code) AS unique_customers,
        count(DISTINCT emp_code) AS unique_employees,
        sum(good)::BIGINT AS total_produced,
        sum(bad)::BIGINT AS total_rejected,
        sum(total_value)::DECIMAL(22, 2) AS revenue
    FROM $measured_records
    WHERE department_name IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue), revenue AS department_revenue FROM $totals_with_rate
