WITH candidates AS (
    SELECT m::DATE AS cutoff, policy_number, policy_ref, txn_type, annual_premium, txn_date,
           row_number() OVER (PARTITION BY m, policy_number
                              ORDER BY txn_effective_date DESC, txn_number DESC NULLS LAST, policy_ref DESC) AS place
    FROM policy_versions
    JOIN generate_series(DATE '2024-08-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS g(m) ON txn_effective_date < m
    WHERE txn_status = 'Committed' AND policy_number IS NOT NULL
),
known AS (
    FROM candidates WHERE txn_date < cutoff QUALIFY place = min(place) OVER (PARTITION BY cutoff, policy_number)
)
SELECT cutoff, policy_number, e.policy_ref AS effective_ref, e.txn_type, e.annual_premium, k.policy_ref AS known_ref,
       k.annual_premium AS known_annual_premium, e.policy_ref IS DISTINCT FROM k.policy_ref AS restated
FROM candidates e LEFT JOIN known k USING (cutoff, policy_number)
WHERE e.place = 1
