-- Each employee and machine with everything that it reaches through regular work together.
WITH RECURSIVE
pairs AS (
    SELECT 'employee:' || emp_code AS one, 'machine:' || machine_code AS other
    FROM production_records
    WHERE emp_code IS NOT NULL AND machine_code IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
),
links AS (FROM pairs UNION SELECT other, one FROM pairs),
reach(member_type, code, reached) AS (
    SELECT kind, code, kind || ':' || code FROM $resource_records WHERE code IS NOT NULL
    UNION
    SELECT member_type, code, other FROM reach JOIN links ON reached = one
)
SELECT member_type, code, min(reached) AS cell, count(*) AS cell_size FROM reach GROUP BY ALL
