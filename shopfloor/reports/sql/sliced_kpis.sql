-- The cards for woven and care labels in the first and third quarter of 2024.
WITH slice AS (
    FROM production_records
    WHERE year(doc_date) = 2024 AND quarter(doc_date) IN (1, 3) AND item_code IN (
        SELECT item_code FROM item_categories WHERE category IN ('Woven Label', 'Care Label')
    )
)
SELECT (SELECT count(*) FROM slice) AS records, *
FROM (WITH production_records AS (FROM slice) FROM $quantity_kpis)
