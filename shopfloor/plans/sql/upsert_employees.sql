-- The stored employees, overwritten by the last acceptable staging row of each code.
WITH staged AS (
    SELECT DISTINCT ON (emp_code) *
    FROM raw_production
    WHERE length(emp_code) BETWEEN 1 AND 20 AND length(emp_name) <= 100
    ORDER BY src_seq DESC
)
SELECT emp_code,
    if(staged.src_seq IS NULL, stored.emp_name, staged.emp_name) AS emp_name,
    CASE
        WHEN stored.emp_code IS NULL THEN 'inserted'
        WHEN staged.src_seq IS NULL THEN 'unchanged'
        WHEN staged.emp_name IS NOT DISTINCT FROM stored.emp_name THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM dim_employees AS stored FULL JOIN staged USING (emp_code)
