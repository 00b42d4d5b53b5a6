-- The stored machines, overwritten by the last acceptable staging row of each code.
WITH staged AS (
    SELECT DISTINCT ON (machine_code) *
    FROM raw_production
    WHERE length(machine_code) BETWEEN 1 AND 50 AND abs(coalesce(per_day_cost, 0)) < 100_000_000
    ORDER BY src_seq DESC
)
SELECT machine_code,
    if(staged.src_seq IS NULL, stored.per_day_cost, staged.per_day_cost)::DECIMAL(10, 2)
        AS per_day_cost,
    CASE
        WHEN stored.machine_code IS NULL THEN 'inserted'
        WHEN staged.src_seq IS NULL THEN 'unchanged'
        WHEN staged.per_day_cost IS NOT DISTINCT FROM stored.per_day_cost THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM dim_machines AS stored FULL JOIN staged USING (machine_code)
