-- The items after all batches in turn, with the batches that added and changed each.
WITH states AS (
    SELECT item_code, item_name, NULL::BIGINT AS batch_id FROM dim_items
    UNION ALL
    SELECT item_code, arg_max(item_name, src_seq), batch_id
    FROM raw_production
    WHERE length(item_code) BETWEEN 1 AND 50 AND length(item_name) <= 200
    GROUP BY item_code, batch_id
),
steps AS (
    SELECT *, lag(item_name) OVER in_turn AS found, row_number() OVER in_turn AS step
    FROM states
    WINDOW in_turn AS (PARTITION BY item_code ORDER BY batch_id NULLS FIRST)
)
SELECT item_code,
    arg_max(item_name, step) AS item_name,
    min(batch_id) FILTER (step = 1) AS inserted_batch,
    count(*) FILTER (found <> steps.item_name) AS updates,
    max(batch_id) FILTER (found <> steps.item_name) AS last_updated_batch
FROM steps
GROUP BY item_code
