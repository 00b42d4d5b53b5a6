-- Each record with its periods and row-level measures. Grades compare whole numbers.
SELECT *,
    date_trunc('month', doc_date)::DATE AS month_start,
    date_trunc('quarter', doc_date)::DATE AS quarter_start,
    produced_qty::BIGINT AS good,
    rejected_qty::BIGINT AS bad,
    good + bad AS units,
    greatest(processed_qty - good, 0) AS wastage,
    if(good > 0, 100 * bad / good, 0) AS bad_per_good,
    if(wo_qty > 0, 100 * good / wo_qty, 0) AS efficiency,
    greatest(good, bad) > 0 AS is_graded,
    len([
        share FOR share IN [5, 10, 20]
        IF units <> 0 AND 100 * bad * sign(units) <= share * abs(units)
    ]) AS limits_kept,
    if(bad = 0, 'Perfect', ['Critical', 'Needs Improvement', 'Good', 'Excellent'][limits_kept + 1])
        AS quality_grade,
    is_graded AND quality_grade = 'Critical' AS is_critical
FROM production_records
