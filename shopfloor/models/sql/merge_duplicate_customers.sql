-- Each customer code with every code that it reaches through shared plain codes and names.
WITH RECURSIVE
named AS (
    SELECT cust_code,
        regexp_replace(lower(cust_code), '[^\p{L}\p{Nd}]', '', 'g') AS plain_code,
        regexp_replace(lower(cust_name), '[^\p{L}\p{Nd}]', '', 'g') AS plain_name
    FROM (
        SELECT cust_code, cust_name FROM dim_customers
        UNION SELECT cust_code, cust_name FROM raw_production
    )
    WHERE cust_code <> ''
),
links(one, other) AS (
    SELECT a.cust_code, b.cust_code FROM named a JOIN named b USING (plain_code)
    WHERE plain_code <> ''
    UNION
    SELECT a.cust_code, b.cust_code FROM named a JOIN named b USING (plain_name)
    WHERE plain_name <> ''
),
reach(cust_code, reached) AS (
    SELECT cust_code, cust_code FROM named
    UNION
    SELECT cust_code, other FROM reach JOIN links ON reached = one
)
SELECT cust_code, min(reached) AS master_code, count(*) AS group_size FROM reach GROUP BY ALL
