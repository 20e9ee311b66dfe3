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
),
kept AS (
    SELECT period_end, left(policy_number, 2) AS policy_state, coverage,
           CASE WHEN policy_status = 'Policy Cancelled' OR expiration_date < period_end THEN 0
                ELSE round((expiration_date - period_end) * rate, 2) END AS held
    FROM rated JOIN policy_versions USING (policy_ref) JOIN months ON txn_date < period_end
    WHERE txn_status = 'Committed' AND policy_number IS NOT NULL AND txn_effective_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY period_end, policy_number, name
                         ORDER BY txn_effective_date DESC, txn_number DESC NULLS LAST) = 1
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
),
billed AS (
    SELECT a.policy_num AS policy_number, entry_date, amount, fee_code
    FROM billing_entries e JOIN billing_accounts a USING (account_number)
    WHERE policy_condition = 1 AND is_valid = 1 AND is_waived <> 1
      AND (ledger = 'BILLING_FEE' AND fee_code IN (2, 4, 5)
           OR ledger = 'STATEMENT_FEE' AND fee_code IN (1, 3) AND is_reversed <> 1)
),
charges AS (
    SELECT policy_number, txn_date::DATE AS day, f.amount, if(f.code = 'TRAVELCLUB', 'ADD', f.code) AS fee_code,
           f.description
    FROM policy_versions, unnest(fees) AS x(f)
    WHERE txn_status = 'Committed' AND f.code <> 'INSFEE'
    UNION ALL
    SELECT policy_number, entry_date, amount, ['INSFEE', 'NSF', 'EFT', 'RNS', 'LAT'][fee_code],
           ['Installment Fee', 'Non-Sufficient Funds Fee', 'EFT Fee', 'Reinstatement Fee', 'Late Fee'][fee_code]
    FROM billed
),
house AS (
    SELECT r.*, left(policy_number, 2) AS policy_state, coverage, gross, net, commission AS commission_part
    FROM written JOIN ranges r ON day >= period_start AND day < period_end
    UNION ALL BY NAME
    SELECT r.*, left(policy_number, 2) AS policy_state, coverage, round(greatest(days, 0) * rate, 2) AS earned
    FROM earning JOIN rated USING (policy_ref) JOIN ranges r USING (period_start, period_end)
    UNION ALL BY NAME
    SELECT r.*, left(policy_number, 2) AS policy_state, fee_code AS coverage, if(date_range = 1, amount, 0) AS fee,
           description AS fee_desc
    FROM charges JOIN ranges r ON day >= period_start AND day < period_end
    UNION ALL BY NAME
    FROM kept JOIN ranges USING (period_end) WHERE date_range = 1
    UNION ALL BY NAME
    FROM in_force JOIN ranges USING (period_end) WHERE date_range = 1
),
facts AS (
    SELECT '40' AS company, 'PA' AS lob, * FROM house
    UNION ALL BY NAME
    SELECT * RENAME (state AS policy_state) FROM losses JOIN ranges USING (period_start, period_end)
)
SELECT reporting_month, date_range, period_start, period_end, strftime(reporting_month, '%B %Y') AS reporting_period,
       '07/15/2025' AS rundate, '08:00:00' AS runtime, co.description AS company,
       lob || ' - ' || li.description AS policy_type, policy_state, coverage,
       min(coalesce(gr.description, cv.description, fee_desc)) AS coverage_desc,
       coalesce(sum(gross), 0)::DECIMAL(18,2) AS grosswritten,
       coalesce(sum(gross - net), 0)::DECIMAL(18,2) AS cancelled,
       coalesce(sum(net), 0)::DECIMAL(18,2) AS netwritten,
       coalesce(sum(fee), 0)::DECIMAL(18,2) AS fees,
       coalesce(round(sum(commission_part), 2), 0)::DECIMAL(18,2) AS commission,
       coalesce(sum(earned), 0)::DECIMAL(18,2) AS EarnedPrem,
       coalesce(sum(held), 0)::DECIMAL(18,2) AS UnearnedPrem,
       coalesce(sum(reserve - recovery), 0)::DECIMAL(18,2) AS Incurred,
       coalesce(sum(payment + expense - recovery), 0)::DECIMAL(18,2) AS paid,
       coalesce(round((sum(payment + expense - recovery) * 1000)::HUGEINT / nullif(sum(gross) * 100, 0)::HUGEINT) / 10,
                0)::DECIMAL(18,1) AS loss_ratio,
       coalesce(round((sum(commission_part) * 1000000)::HUGEINT / nullif(sum(net) * 1000, 0)::HUGEINT) / 10, 0)
           ::DECIMAL(18,1) AS avg_commission,
       coalesce(sum(inforce_prem), 0)::DECIMAL(18,2) AS inforce_prem,
       coalesce(max(inforce_policies), 0) AS inforce_policies, u.company AS company_code, lob
FROM facts u
LEFT JOIN code_lists co ON co.code_type = 'COMPANY' AND co.code = u.company
LEFT JOIN code_lists li ON li.code_type = 'LOB' AND li.code = if(lob = 'PA', 'PPA', lob)
LEFT JOIN code_lists gr ON gr.code_type = 'GROUP_COVERAGE' AND gr.code = coverage
LEFT JOIN code_lists cv ON cv.code_type = 'COVERAGE' AND cv.code = coverage
GROUP BY ALL
