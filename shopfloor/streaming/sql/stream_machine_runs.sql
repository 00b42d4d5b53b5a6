-- A run starts at each record that follows its machine's previous one by more than three days.
WITH marked AS (
    SELECT *,
        doc_date - lag(doc_date) OVER (PARTITION BY machine_code ORDER BY doc_date) > 3 AS starts
    FROM production_records
    WHERE machine_code IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY machine_code ORDER BY doc_date) AS run
    FROM marked
)
SELECT machine_code,
    min(doc_date) AS first_date,
    max(doc_date) AS last_date,
    count(*) AS records,
    sum(produced_qty)::BIGINT AS total_produced,
    sum(rejected_qty)::BIGINT AS total_rejected
FROM numbered
GROUP BY machine_code, run
