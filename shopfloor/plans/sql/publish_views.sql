-- The number of rows in each published view.
SELECT 'dashboard_records' AS view_name, count(*) AS row_count FROM $dashboard_records
UNION ALL SELECT 'quality_metrics', count(*) FROM $quality_metrics
UNION ALL SELECT 'production_summary', count(*) FROM $production_summary
UNION ALL SELECT 'machine_utilization', count(*) FROM $machine_utilization
UNION ALL SELECT 'plant_kpis', count(*) FROM $plant_kpis
UNION ALL SELECT 'customer_analysis', count(*) FROM $customer_analysis
UNION ALL SELECT 'customer_summary', count(*) FROM $customer_summary
UNION ALL SELECT 'daily_production_summary', count(*) FROM $daily_production_summary
UNION ALL SELECT 'monthly_production_trends', count(*) FROM $monthly_production_trends
UNION ALL SELECT 'department_performance', count(*) FROM $department_performance
UNION ALL SELECT 'quality_analysis', count(*) FROM $quality_analysis
