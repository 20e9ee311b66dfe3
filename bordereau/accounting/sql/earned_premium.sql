WITH months AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(DATE '2024-06-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS g(m)
),
periods AS (
    FROM months
    UNION ALL VALUES (DATE '2025-01-01', DATE '2025-07-01'), (DATE '2025-01-01', DATE '2025-08-01')
),
rated AS (
    SELECT policy_ref, name, CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage,
           (c.annual_premium * 100)::HUGEINT * 10000 AS millionths, nullif(expiration_date - effective_date, 0) AS term,
           (sign(millionths * term) * ((2 * abs(millionths) + abs(term)) // (2 * abs(term))))::DECIMAL(20,0) * 0.000001
               AS rate
    FROM vehicle_coverages c JOIN policy_versions USING (policy_ref)
),
spans AS (
    SELECT p.*, policy_ref, policy_number, txn_type, policy_status, txn_effective_date AS e, txn_date::DATE AS d,
           coalesce(lead(txn_effective_date) OVER (PARTITION BY period_start, period_end, policy_number
                        ORDER BY txn_effective_date, txn_number NULLS FIRST, policy_ref), expiration_date) AS x
    FROM policy_versions JOIN periods p ON txn_date::DATE < period_end
    WHERE txn_status = 'Committed' AND policy_number IS NOT NULL AND txn_effective_date IS NOT NULL
),
earning AS (
    SELECT *, CASE WHEN txn_type = 'Cancellation' OR policy_status = 'Policy Cancelled' THEN 0
                   WHEN e >= d THEN least(x, period_end) - greatest(e, period_start)
                   WHEN x <= d THEN if(d >= period_start, x - e, 0)
                   WHEN x BETWEEN period_start AND period_end THEN x - e
                   ELSE period_end - e END AS days
    FROM spans
)
SELECT period_start, period_end, left(policy_number, 2) AS policy_state, coverage,
       coalesce(sum(round(greatest(days, 0) * rate, 2)), 0)::DECIMAL(18,2) AS earned_prem
FROM earning JOIN rated USING (policy_ref)
GROUP BY ALL
