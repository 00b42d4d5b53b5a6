-- The units at each of the four stages.
WITH stages(stage_no, stage, units) AS (
    SELECT 1, 'work_order', sum(wo_qty) FROM production_records
    UNION ALL SELECT 2, 'press', sum(press_qty) FROM production_records
    UNION ALL SELECT 3, 'processed', sum(processed_qty) FROM production_records
    UNION ALL SELECT 4, 'produced', sum(produced_qty) FROM production_records
)
SELECT stage_no, stage,
    ifnull(units, 0)::BIGINT AS total_units,
    100 * units / nullif(first(units) OVER (ORDER BY stage_no), 0) AS percent_of_first
FROM stages
