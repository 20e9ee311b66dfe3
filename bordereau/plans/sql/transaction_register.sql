WITH billed AS (
    SELECT a.policy_num AS policy_number, entry_date, amount, fee_code
    FROM billing_entries e JOIN billing_accounts a USING (account_number)
    WHERE policy_condition = 1 AND is_valid = 1 AND is_waived <> 1
      AND (ledger = 'BILLING_FEE' AND fee_code IN (2, 4, 5)
           OR ledger = 'STATEMENT_FEE' AND fee_code IN (1, 3) AND is_reversed <> 1)
),
listed AS (
    SELECT txn_date::DATE AS day, policy_number, txn_effective_date AS effective,
           CASE WHEN txn_status = 'Voided' THEN if(policy_status = 'Non-Renewal - Added', 'Non-Renewal', policy_status)
                WHEN txn_type IN ('Policy', 'NEW') THEN 'New Business'
                WHEN txn_type = 'Cancellation' THEN 'Cancellation - ' || premium_type
                ELSE txn_type END AS transaction_type,
           CASE WHEN txn_status = 'Voided' THEN 0 WHEN txn_type = 'Cancellation' THEN -annual_premium
                ELSE annual_premium END AS term_premium,
           CASE WHEN txn_status = 'Voided' THEN 0 ELSE effective_premium END AS premium,
           CASE WHEN txn_status = 'Voided' OR txn_type = 'Endorsement' THEN 0
                WHEN txn_type = 'Cancellation' THEN -list_sum([f.annual_amount FOR f IN fees])
                ELSE list_sum([f.annual_amount FOR f IN fees]) END AS term_fees,
           CASE WHEN txn_status = 'Voided' OR txn_type = 'Endorsement' THEN 0
                ELSE list_sum([f.amount FOR f IN fees]) END AS charged
    FROM policy_versions
    WHERE len(fees) > 0 AND (txn_status = 'Committed' OR txn_status = 'Voided' AND (
        txn_type = 'Cancellation' AND policy_status = 'Pending Cancellation'
        OR txn_type = 'Renewal' AND policy_status = 'Renewal-Offered'
        OR txn_type = 'Reinstate' AND policy_status = 'Rescind'
        OR policy_status = 'Non-Renewal - Added'))
    UNION ALL
    SELECT entry_date, policy_number, entry_date,
           ['Installment', 'NSF', 'EFT', 'Reinstatement', 'Late'][fee_code] || ' Fee', 0, 0, amount, amount
    FROM billed
)
SELECT date_trunc('month', day)::DATE AS startdate, last_day(day) + 1 AS enddate, policy_number[:4] AS policytype,
       policy_number[5:] AS policynumber, strftime(effective, '%m/%d/%Y') AS transaction_eff_date, transaction_type,
       CASE WHEN effective < enddate THEN 'Current' WHEN effective >= enddate THEN 'Future' END AS effective_type,
       term_premium::DECIMAL(18,2) AS inforce_prem, premium::DECIMAL(18,2) AS written_prem,
       term_fees::DECIMAL(18,2) AS inforce_fees, charged::DECIMAL(18,2) AS written_fees
FROM listed
WHERE day >= DATE '2024-08-01' AND day < DATE '2025-08-01'
