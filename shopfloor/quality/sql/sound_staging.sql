-- The staging rows that break no rule.
SELECT * FROM $dated_staging ANTI JOIN $validate_staging USING (src_seq)
