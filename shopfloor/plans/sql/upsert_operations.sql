-- The stored operations, overwritten by the last acceptable staging row of each code.
WITH staged AS (
    SELECT DISTINCT ON (operation_code) *
    FROM raw_production
    WHERE length(operation_code) BETWEEN 1 AND 50 AND length(operation_name) <= 100
    ORDER BY src_seq DESC
)
SELECT operation_code,
    if(staged.src_seq IS NULL, stored.operation_name, staged.operation_name) AS operation_name,
    CASE
        WHEN stored.operation_code IS NULL THEN 'inserted'
        WHEN staged.src_seq IS NULL THEN 'unchanged'
        WHEN staged.operation_name IS NOT DISTINCT FROM stored.operation_name THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM dim_operations AS stored FULL JOIN staged USING (operation_code)
