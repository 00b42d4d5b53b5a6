-- The stored customers, overwritten by the last acceptable staging row of each code.
WITH staged AS (
    SELECT DISTINCT ON (cust_code) *
    FROM raw_production
    WHERE length(cust_code) BETWEEN 1 AND 20
        AND length(cust_name) <= 100
        AND length(coalesce(buyer, '')) <= 100
    ORDER BY src_seq DESC
)
SELECT cust_code,
    if(staged.src_seq IS NULL, stored.cust_name, staged.cust_name) AS cust_name,
    if(staged.src_seq IS NULL, stored.buyer, staged.buyer) AS buyer,
    CASE
        WHEN stored.cust_code IS NULL THEN 'inserted'
        WHEN staged.src_seq IS NULL THEN 'unchanged'
        WHEN staged.cust_name IS NOT DISTINCT FROM stored.cust_name
            AND staged.buyer IS NOT DISTINCT FROM stored.buyer THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM dim_customers AS stored FULL JOIN staged USING (cust_code)
