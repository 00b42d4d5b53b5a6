-- Output and its share for each value of four columns.
SELECT compared_by, group_value,
    sum(produced_qty)::BIGINT AS total_produced,
    100 * total_produced / nullif(sum(total_produced) OVER (PARTITION BY compared_by), 0)
        AS share_percent
FROM production_records UNPIVOT INCLUDE NULLS (
    group_value FOR compared_by IN (department_name, operation_code, designer, delivery_period)
)
GROUP BY compared_by, group_value
