-- The ten employees and ten machines with the most rejects.
SELECT kind AS source_type,
    row_number() OVER (PARTITION BY kind ORDER BY sum(bad) DESC, code)::INT AS place,
    code,
    sum(bad)::BIGINT AS total_rejected
FROM $resource_records
WHERE code IS NOT NULL
GROUP BY kind, code
QUALIFY place <= 10
