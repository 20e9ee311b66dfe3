WITH rated AS (
    SELECT policy_ref, name, CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage,
           (c.annual_premium * 100)::HUGEINT * 10000 AS millionths, nullif(expiration_date - effective_date, 0) AS term,
           (sign(millionths * term) * ((2 * abs(millionths) + abs(term)) // (2 * abs(term))))::DECIMAL(20,0) * 0.000001
               AS rate
    FROM vehicle_coverages c JOIN policy_versions USING (policy_ref)
),
spans AS (
    SELECT *, coalesce(lead(txn_effective_date) OVER (PARTITION BY policy_number
                           ORDER BY txn_effective_date, txn_number NULLS FIRST, policy_ref), expiration_date) AS stop
    FROM policy_versions
    WHERE txn_status = 'Committed' AND policy_number IS NOT NULL AND txn_effective_date IS NOT NULL
)
SELECT day::DATE AS earned_date, left(policy_number, 2) AS policy_state, name AS coverage, count(*) AS lines,
       sum(rate)::DECIMAL(24,6) AS earned_prem
FROM spans
JOIN rated USING (policy_ref)
JOIN generate_series(DATE '2024-07-01', DATE '2025-07-14', INTERVAL 1 DAY) AS g(day)
  ON day >= txn_effective_date AND day < stop
WHERE txn_type IS DISTINCT FROM 'Cancellation' AND policy_status IS DISTINCT FROM 'Policy Cancelled'
  AND term > 0 AND rate IS NOT NULL
GROUP BY 1, 2, 3
