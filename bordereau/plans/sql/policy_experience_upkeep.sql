WITH months(period_start, period_end) AS (
    VALUES (DATE '2025-06-01', DATE '2025-07-01'), (DATE '2025-07-01', DATE '2025-08-01')
),
seen_versions AS (FROM policy_versions WHERE policy_number IS NOT NULL AND last_updated_on::DATE <= DATE '2025-07-15'),
seen_claims AS (FROM claim_ledger WHERE policy_number IS NOT NULL AND acc_date <= DATE '2025-07-15'),
changed AS (
    SELECT policy_number FROM seen_versions WHERE last_updated_on::DATE > DATE '2025-07-01'
    UNION SELECT policy_number FROM seen_claims WHERE acc_date > DATE '2025-07-01'
),
known AS (FROM seen_versions JOIN months ON txn_date < period_end WHERE txn_status = 'Committed'),
lines AS (
    SELECT policy_ref, name, CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage,
           coalesce(c.effective_premium, 0)::DECIMAL(30,2) AS premium, c.annual_premium AS term_premium,
           (c.annual_premium * 100)::HUGEINT * 10000 AS millionths, nullif(expiration_date - effective_date, 0) AS term,
           (sign(millionths * term) * ((2 * abs(millionths) + abs(term)) // (2 * abs(term))))::DECIMAL(20,0) * 0.000001
               AS rate
    FROM vehicle_coverages c JOIN seen_versions USING (policy_ref)
),
rates AS (
    SELECT DISTINCT policy_ref, r.commission_type, r.value FROM seen_versions, unnest(commission_rates) AS x(r)
    WHERE r.value > 0 AND r.transaction_type = 'NEW'
),
booked AS (
    FROM known JOIN lines USING (policy_ref)
    WHERE txn_effective_date < period_end AND greatest(txn_date::DATE, txn_effective_date) >= period_start
),
written AS (
    SELECT period_start, policy_number, coverage, if(txn_type <> 'Cancellation', premium, 0) AS gross, premium AS net,
           premium * r.value * 0.01 AS share
    FROM booked b
    JOIN code_lists g ON g.code_type = 'RATE_GROUP' AND g.code = b.name
    LEFT JOIN rates r ON r.policy_ref = b.policy_ref AND r.commission_type = g.maps_to
    UNION ALL
    SELECT period_start, policy_number, coverage, 0, 0, premium * r.value * 0.01
    FROM booked b JOIN rates r ON r.policy_ref = b.policy_ref AND r.commission_type = b.name
),
spans AS (
    SELECT *, txn_effective_date AS e, txn_date::DATE AS d,
           coalesce(lead(txn_effective_date) OVER (PARTITION BY period_start, policy_number
                        ORDER BY txn_effective_date, txn_number NULLS FIRST, policy_ref), expiration_date) AS x
    FROM known WHERE txn_effective_date IS NOT NULL
),
earned AS (
    SELECT period_start, policy_number, coverage, round(rate * greatest(0, CASE
               WHEN txn_type = 'Cancellation' OR policy_status = 'Policy Cancelled' THEN 0
               WHEN e >= d THEN least(x, period_end) - greatest(e, period_start)
               WHEN x <= d THEN if(d >= period_start, x - e, 0)
               WHEN x BETWEEN period_start AND period_end THEN x - e
               ELSE period_end - e END), 2) AS earned
    FROM spans JOIN lines USING (policy_ref)
),
unearned AS (
    SELECT period_start, policy_number, coverage,
           CASE WHEN policy_status = 'Policy Cancelled' OR expiration_date < period_end THEN 0
                ELSE round((expiration_date - period_end) * rate, 2) END AS held
    FROM spans JOIN lines USING (policy_ref)
    QUALIFY rank() OVER (PARTITION BY period_end, policy_number, name ORDER BY e DESC, txn_number DESC NULLS LAST) = 1
),
in_force AS (
    SELECT period_start, policy_number, coverage, term_premium
    FROM (FROM known
          QUALIFY row_number() OVER (PARTITION BY period_end, policy_number
                                     ORDER BY txn_date DESC, txn_number DESC NULLS LAST, policy_ref DESC) = 1)
    JOIN lines USING (policy_ref)
    WHERE txn_type <> 'Cancellation' AND expiration_date >= period_end
),
losses AS (
    SELECT period_start, policy_number, if(c.maps_to = 'LIA', cov_code, c.maps_to) AS coverage,
           coalesce(amount, 0) AS a, t.maps_to AS kind,
           CASE WHEN kind IN ('S', 'X', 'Y') THEN a WHEN kind IN ('3', '4', '5') THEN -a ELSE 0 END AS recovery,
           CASE WHEN kind IN ('R', 'V', '%') THEN a WHEN kind IN ('C', 'N', '^') THEN -a ELSE 0 END AS reserve,
           CASE WHEN kind IN ('P', 'E') THEN a WHEN kind IN ('1', '2') THEN -a ELSE 0 END AS payment
    FROM (SELECT *, date_trunc('month', acc_date)::DATE AS period_start FROM seen_claims)
    SEMI JOIN written USING (period_start, policy_number)
    JOIN code_lists t ON t.code_type = 'FINANCIAL_TYPE' AND t.code = opr_type
    JOIN code_lists c ON c.code_type = 'COVERAGE' AND c.code = cov_code
    WHERE sup_valid = '1' AND rev_trans_flg = '0' AND coalesce(approval_status, 'A') = 'A'
      AND company IN (SELECT code FROM code_lists WHERE code_type = 'COMPANY' AND is_valid)
)
SELECT period_start, policy_number, coverage,
       coalesce(sum(gross), 0)::DECIMAL(18,2) AS grosswritten, coalesce(sum(net), 0)::DECIMAL(18,2) AS netwritten,
       coalesce(round(sum(share), 2), 0)::DECIMAL(18,2) AS commission,
       coalesce(sum(earned), 0)::DECIMAL(18,2) AS earned_prem, coalesce(sum(held), 0)::DECIMAL(18,2) AS unearned_prem,
       coalesce(sum(term_premium), 0)::DECIMAL(18,2) AS inforce_prem,
       coalesce(sum(reserve - recovery), 0)::DECIMAL(18,2) AS incurred,
       coalesce(sum(payment - recovery), 0)::DECIMAL(18,2) AS paid,
       if(policy_number IN (FROM changed), DATE '2025-07-15', DATE '2025-07-01') AS refreshed_on
FROM (FROM written UNION ALL BY NAME FROM earned UNION ALL BY NAME FROM unearned
      UNION ALL BY NAME FROM in_force UNION ALL BY NAME FROM losses)
GROUP BY period_start, policy_number, coverage
