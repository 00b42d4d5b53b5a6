-- The stored items, overwritten by the last acceptable staging row of each code.
WITH staged AS (
    SELECT DISTINCT ON (item_code) *
    FROM raw_production
    WHERE length(item_code) BETWEEN 1 AND 50 AND length(item_name) <= 200
    ORDER BY src_seq DESC
)
SELECT item_code,
    if(staged.src_seq IS NULL, stored.item_name, staged.item_name) AS item_name,
    CASE
        WHEN stored.item_code IS NULL THEN 'inserted'
        WHEN staged.src_seq IS NULL THEN 'unchanged'
        WHEN staged.item_name IS NOT DISTINCT FROM stored.item_name THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM dim_items AS stored FULL JOIN staged USING (item_code)
