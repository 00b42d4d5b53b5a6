-- Codes on records that their dimension lacks.
SELECT *
FROM $record_keys ANTI JOIN $dimension_keys USING (column_name, code)
WHERE column_name <> 'department_name'
