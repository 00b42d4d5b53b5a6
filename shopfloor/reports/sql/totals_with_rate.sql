-- The caller's totals with their pooled rejection rate, rounded in whole hundredths of a percent.
SELECT * EXCLUDE (part, whole, hundredths),
    (hundredths::DECIMAL(24) * 0.01)::DECIMAL(22, 2) AS rejection_rate_percent
FROM (
    SELECT *,
        total_rejected::HUGEINT AS part,
        nullif(part + total_produced, 0) AS whole,
        sign(part * whole) * ((20_000 * abs(part) + abs(whole)) // (2 * abs(whole))) AS hundredths
    FROM totals
)
