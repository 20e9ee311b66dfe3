WITH months AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(DATE '2024-06-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS g(m)
),
standing AS (
    SELECT period_end, policy_ref, policy_number, txn_type, expiration_date
    FROM policy_versions JOIN months ON txn_date < period_end
    WHERE txn_status = 'Committed' AND policy_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY period_end, policy_number
                               ORDER BY txn_date DESC, txn_number DESC NULLS LAST, policy_ref DESC) = 1
),
in_force AS (
    SELECT period_end, left(policy_number, 2) AS policy_state,
           CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage,
           coalesce(sum(annual_premium), 0)::DECIMAL(18,2) AS inforce_prem,
           count(DISTINCT policy_number) AS inforce_policies
    FROM standing JOIN vehicle_coverages USING (policy_ref)
    WHERE txn_type <> 'Cancellation' AND expiration_date >= period_end
    GROUP BY ALL
)
FROM in_force
