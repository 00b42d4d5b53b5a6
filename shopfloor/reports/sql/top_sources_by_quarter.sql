-- Each department's three worst sources per quarter, and whether the quarter before lists them.
WITH listed AS (
    SELECT quarter_start, department_name, kind AS source_type,
        row_number() OVER (
            PARTITION BY quarter_start, department_name, kind ORDER BY sum(bad) DESC, code
        )::INT AS place,
        code,
        sum(bad)::BIGINT AS total_rejected
    FROM $resource_records
    WHERE code IS NOT NULL AND department_name IS NOT NULL
    GROUP BY quarter_start, department_name, kind, code
    HAVING total_rejected > 0
    QUALIFY place <= 3
)
SELECT *, EXISTS (
    FROM listed AS earlier
    WHERE (earlier.department_name, earlier.source_type, earlier.code)
            = (listed.department_name, listed.source_type, listed.code)
        AND earlier.quarter_start + INTERVAL 3 MONTHS = listed.quarter_start
) AS listed_before
FROM listed
