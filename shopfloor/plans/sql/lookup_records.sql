-- The standing lookups, answered by a full read.
WITH fact AS (SELECT * EXCLUDE (created_at) FROM production_records)
SELECT 'week' AS lookup_name, * FROM fact WHERE doc_date BETWEEN '2024-02-26' AND '2024-03-03'
UNION ALL
SELECT 'department', * FROM fact
WHERE department_name = 'Printing' AND doc_date BETWEEN '2024-02-15' AND '2024-04-10'
UNION ALL
SELECT 'customer', * FROM fact WHERE cust_code = 'C00000001' AND year(doc_date) = 2023
UNION ALL
SELECT 'item', * FROM fact WHERE item_code = 'MC027'
