WITH months AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(DATE '2024-06-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS g(m)
),
periods AS (
    FROM months
    UNION ALL VALUES (DATE '2025-01-01', DATE '2025-07-01'), (DATE '2025-01-01', DATE '2025-08-01')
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
),
movements AS (
    SELECT m.*, t.maps_to AS category
    FROM claim_ledger m JOIN code_lists t ON t.code_type = 'FINANCIAL_TYPE' AND t.code = opr_type
    WHERE sup_valid = '1' AND rev_trans_flg = '0' AND coalesce(approval_status, 'A') = 'A'
),
losses AS (
    SELECT p.*, company, if(lob = 'PPA', 'PA', lob) AS lob, state,
           if(c.maps_to = 'LIA', cov_code, c.maps_to) AS coverage, coalesce(amount, 0) AS a,
           CASE WHEN category IN ('S', 'X', 'Y') THEN a WHEN category IN ('3', '4', '5') THEN -a ELSE 0 END AS recovery,
           CASE WHEN category IN ('R', 'V', '%') THEN a WHEN category IN ('C', 'N', '^') THEN -a ELSE 0 END AS reserve,
           CASE category WHEN 'P' THEN a WHEN '1' THEN -a ELSE 0 END AS payment,
           CASE category WHEN 'E' THEN a WHEN '2' THEN -a ELSE 0 END AS expense
    FROM movements m
    JOIN periods p ON acc_date >= period_start AND acc_date < period_end
    JOIN code_lists c ON c.code_type = 'COVERAGE' AND c.code = cov_code
    WHERE company IN (SELECT code FROM code_lists WHERE code_type = 'COMPANY' AND is_valid)
      AND EXISTS (FROM written w WHERE w.policy_number = m.policy_number AND day >= period_start AND day < period_end)
)
SELECT period_start, period_end, company, lob, state, coverage, sum(reserve - recovery)::DECIMAL(18,2) AS incurred,
       sum(payment + expense - recovery)::DECIMAL(18,2) AS paid
FROM losses
GROUP BY ALL
