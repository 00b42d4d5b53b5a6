-- Products by descending rejects, with their running share.
WITH items AS (
    SELECT item_code, sum(rejected_qty)::BIGINT AS total_rejected
    FROM production_records
    WHERE item_code IS NOT NULL
    GROUP BY ALL
    HAVING total_rejected > 0
)
SELECT *,
    row_number() OVER worst_first AS place,
    100 * sum(total_rejected) OVER worst_first / sum(total_rejected) OVER () AS cumulative_percent,
    5 * (sum(total_rejected) OVER worst_first - total_rejected) < 4 * sum(total_rejected) OVER ()
        AS vital
FROM items
WINDOW worst_first AS (ORDER BY total_rejected DESC, item_code)
