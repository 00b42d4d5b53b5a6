-- Each month's five employees and five machines with the most rejects.
SELECT month_start, kind AS source_type,
    row_number() OVER (PARTITION BY month_start, kind ORDER BY sum(bad) DESC, code)::INT AS place,
    code,
    sum(bad)::BIGINT AS total_rejected
FROM $resource_records
WHERE code IS NOT NULL
GROUP BY month_start, kind, code
HAVING total_rejected > 0
QUALIFY place <= 5
