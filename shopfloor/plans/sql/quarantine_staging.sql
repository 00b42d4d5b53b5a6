-- What becomes of each staging row, and why.
WITH faults AS (
    SELECT src_seq, string_agg(fault, ',' ORDER BY fault) AS reasons
    FROM (SELECT src_seq, column_name || ':' || rule AS fault FROM $validate_staging)
    GROUP BY src_seq
)
SELECT src_seq,
    if(reasons IS NULL, if(is_record, 'record', 'dimensions_only'), 'quarantined') AS outcome,
    reasons
FROM $dated_staging LEFT JOIN faults USING (src_seq)
