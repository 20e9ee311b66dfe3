WITH months AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(DATE '2024-06-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS g(m)
),
rated AS (
    SELECT policy_ref, name, CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage,
           (c.annual_premium * 100)::HUGEINT * 10000 AS millionths, nullif(expiration_date - effective_date, 0) AS term,
           (sign(millionths * term) * ((2 * abs(millionths) + abs(term)) // (2 * abs(term))))::DECIMAL(20,0) * 0.000001
               AS rate
    FROM vehicle_coverages c JOIN policy_versions USING (policy_ref)
),
kept AS (
    SELECT period_end, left(policy_number, 2) AS policy_state, coverage,
           CASE WHEN policy_status = 'Policy Cancelled' OR expiration_date < period_end THEN 0
                ELSE round((expiration_date - period_end) * rate, 2) END AS held
    FROM rated JOIN policy_versions USING (policy_ref) JOIN months ON txn_date < period_end
    WHERE txn_status = 'Committed' AND policy_number IS NOT NULL AND txn_effective_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY period_end, policy_number, name
                         ORDER BY txn_effective_date DESC, txn_number DESC NULLS LAST) = 1
)
SELECT period_end, policy_state, coverage, coalesce(sum(held), 0)::DECIMAL(18,2) AS unearned_prem
FROM kept
GROUP BY ALL
