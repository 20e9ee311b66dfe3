WITH months AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(DATE '2024-06-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS g(m)
),
periods AS (
    FROM months
    UNION ALL VALUES (DATE '2025-01-01', DATE '2025-07-01'), (DATE '2025-01-01', DATE '2025-08-01')
),
ranges AS (
    SELECT r.period_start AS reporting_month, date_range, p.*
    FROM months r, periods p, unnest([1, 2, 3]) AS d(date_range)
    WHERE r.period_start >= DATE '2025-06-01' AND CASE date_range
        WHEN 1 THEN p.period_start = r.period_start AND p.period_end = r.period_end
        WHEN 2 THEN p.period_start = DATE '2025-01-01' AND p.period_end = r.period_end
        ELSE p.period_end - p.period_start <= 31 AND date_diff('month', p.period_start, r.period_start) BETWEEN 0 AND 12
    END
),
rates AS (
    SELECT DISTINCT policy_ref, r.commission_type, r.value
    FROM policy_versions, unnest(commission_rates) AS x(r)
    WHERE r.value > 0 AND r.transaction_type = 'NEW'
),
booked AS (
    SELECT policy_ref, policy_number, txn_type, name, coalesce(c.effective_premium, 0)::DECIMAL(30,2) AS premium,
           greatest(txn_date::DATE, txn_effective_date) AS day,
           CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage
    FROM policy_versions JOIN vehicle_coverages c USING (policy_ref)
    WHERE txn_status = 'Committed' AND txn_date IS NOT NULL AND txn_effective_date IS NOT NULL
),
written AS (
    SELECT policy_number, day, coverage, if(txn_type <> 'Cancellation', premium, 0) AS gross, premium AS net,
           coalesce(premium * r.value * 0.01, 0) AS commission
    FROM booked b
    JOIN code_lists g ON g.code_type = 'RATE_GROUP' AND g.code = b.name
    LEFT JOIN rates r ON r.policy_ref = b.policy_ref AND r.commission_type = g.maps_to
    UNION ALL
    SELECT policy_number, day, coverage, 0, 0, premium * r.value * 0.01
    FROM booked b JOIN rates r ON r.policy_ref = b.policy_ref AND r.commission_type = b.name
)
SELECT reporting_month, date_range, period_start, left(policy_number, 2) AS policy_state, coverage,
       sum(gross)::DECIMAL(18,2) AS grosswritten, sum(gross - net)::DECIMAL(18,2) AS cancelled,
       sum(net)::DECIMAL(18,2) AS netwritten, round(sum(w.commission), 2)::DECIMAL(18,2) AS commission,
       coalesce(round((sum(w.commission) * 1000000)::HUGEINT / nullif(sum(net) * 1000, 0)::HUGEINT) / 10, 0)
           ::DECIMAL(18,1) AS avg_commission
FROM written w JOIN ranges ON day >= period_start AND day < period_end
GROUP BY ALL
