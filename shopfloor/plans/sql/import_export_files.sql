-- The well-formed export lines, split into typed fields.
WITH pieces AS (
    SELECT DISTINCT line_id, line_text || ',' AS line,
        regexp_extract_all(line, '("([^"]|"")*"|[^",]*),') AS with_commas
    FROM export_lines
    WHERE line_no <> 1
),
fields AS (
    SELECT line_id, list_transform(with_commas, lambda piece: nullif(
        if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), ''
    )) AS f
    FROM pieces
    WHERE len(with_commas) = 25 AND array_to_string(with_commas, '') = line
),
numeric_fields_fit AS MATERIALIZED (
    FROM fields
    WHERE list_bool_and(
        list_transform(f[17:23], lambda n:
            n IS NULL OR (n SIMILAR TO '-?[0-9]+' AND try_cast(n AS BIGINT) IS NOT NULL))
        || list_transform([f[25]], lambda n:
            n IS NULL OR (n SIMILAR TO '-?[0-9]+' AND try_cast(n AS INT) IS NOT NULL))
        || list_transform([f[11], f[24]], lambda n: n IS NULL OR (
            n SIMILAR TO '-?[0-9]+(\.[0-9][0-9]?)?' AND try_cast(n AS DECIMAL(16, 2)) IS NOT NULL))
    )
)
SELECT line_id, f[1] AS doc_num, f[2] AS doc_date,
    f[3] AS cust_code, f[4] AS cust_name, f[5] AS buyer,
    f[6] AS emp_code, f[7] AS emp_name,
    f[8] AS item_code, f[9] AS item_name,
    f[10] AS machine_code, f[11]::DECIMAL(16, 2) AS per_day_cost,
    f[12] AS operation_code, f[13] AS operation_name,
    f[14] AS department_name, f[15] AS designer, f[16] AS delivery_period,
    f[17]::BIGINT AS press_qty, f[18]::BIGINT AS processed_qty, f[19]::BIGINT AS produced_qty,
    f[20]::BIGINT AS rejected_qty, f[21]::BIGINT AS today_manufactured_qty,
    f[22]::BIGINT AS total_qty, f[23]::BIGINT AS wo_qty,
    f[24]::DECIMAL(16, 2) AS total_value, f[25]::INT AS repeat_flag
FROM numeric_fields_fit
