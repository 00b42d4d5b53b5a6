-- Product and operation pairs with at least 0.2% of all rejected units.
SELECT item_code, operation_code, sum(rejected_qty)::BIGINT AS estimated_rejected
FROM production_records
WHERE rejected_qty > 0 AND item_code IS NOT NULL AND operation_code IS NOT NULL
GROUP BY item_code, operation_code
QUALIFY 500 * estimated_rejected >= sum(estimated_rejected) OVER ()
