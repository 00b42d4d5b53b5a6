-- Runs of equal cost. Within one, a row's place among its machine's rows and its place among those
-- with the same cost differ by a constant.
WITH placed AS (
    SELECT machine_code, per_day_cost, src_seq,
        row_number() OVER (PARTITION BY machine_code ORDER BY src_seq)
            - row_number() OVER (PARTITION BY machine_code, per_day_cost ORDER BY src_seq) AS run
    FROM raw_production
    WHERE machine_code <> ''
)
SELECT machine_code,
    row_number() OVER in_order AS version,
    per_day_cost,
    min(src_seq) AS from_seq,
    lead(min(src_seq)) OVER in_order AS to_seq,
    count(*) AS staged_rows
FROM placed
GROUP BY machine_code, per_day_cost, run
WINDOW in_order AS (PARTITION BY machine_code ORDER BY min(src_seq))
