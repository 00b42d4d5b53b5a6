-- Runs of equal name and buyer. Within one, a row's place among its customer's rows and its place
-- among those with the same name and buyer differ by a constant.
WITH placed AS (
    SELECT cust_code, cust_name, buyer, src_seq,
        row_number() OVER (PARTITION BY cust_code ORDER BY src_seq)
            - row_number() OVER (PARTITION BY cust_code, cust_name, buyer ORDER BY src_seq) AS run
    FROM raw_production
    WHERE cust_code <> ''
)
SELECT cust_code,
    row_number() OVER in_order AS version,
    cust_name,
    buyer,
    min(src_seq) AS from_seq,
    lead(min(src_seq)) OVER in_order AS to_seq,
    count(*) AS staged_rows
FROM placed
GROUP BY cust_code, cust_name, buyer, run
WINDOW in_order AS (PARTITION BY cust_code ORDER BY min(src_seq))
