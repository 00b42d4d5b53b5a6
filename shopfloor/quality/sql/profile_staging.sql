-- Missing, empty and distinct values and the longest text of each booking column.
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (src_seq, batch_id))::TEXT FROM raw_production)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    count(cells.column_name) - count(cell) AS null_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(DISTINCT cell) AS distinct_values,
    (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE raw_production) LEFT JOIN cells USING (column_name)
WHERE column_name NOT IN ('src_seq', 'batch_id')
GROUP BY column_name
