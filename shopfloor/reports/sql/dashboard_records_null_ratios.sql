-- The dashboard's records with ratios that are null only for a zero denominator.
SELECT * EXCLUDE (production_month_name) REPLACE (
    if(produced_qty = 0, NULL, 100::DOUBLE * rejected_qty / produced_qty) AS rejection_rate_percent,
    if(wo_qty = 0, NULL, 100::DOUBLE * produced_qty / wo_qty) AS production_efficiency_percent,
    if(total_qty = 0, NULL, total_value::DOUBLE / total_qty) AS value_per_unit
)
FROM $dashboard_records
