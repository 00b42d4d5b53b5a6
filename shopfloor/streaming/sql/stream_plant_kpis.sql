-- Once every record has arrived, the live figures equal the batch ones.
FROM $plant_kpis
