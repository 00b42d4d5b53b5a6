-- Dimension members that no record refers to.
SELECT table_name, code AS member_key
FROM $dimension_keys ANTI JOIN $record_keys USING (column_name, code)
