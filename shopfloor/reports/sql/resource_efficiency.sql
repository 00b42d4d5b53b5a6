-- Output against ordered quantity for each employee and machine.
SELECT kind AS resource_type, code,
    sum(good)::BIGINT AS total_produced,
    sum(wo_qty)::BIGINT AS total_ordered,
    avg(efficiency) AS avg_efficiency
FROM $resource_records
GROUP BY ALL
