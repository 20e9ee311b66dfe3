WITH movements AS (
    SELECT m.*, t.maps_to AS category
    FROM claim_ledger m JOIN code_lists t ON t.code_type = 'FINANCIAL_TYPE' AND t.code = opr_type
    WHERE sup_valid = '1' AND rev_trans_flg = '0' AND coalesce(approval_status, 'A') = 'A'
),
marked AS (
    SELECT date_trunc('month', acc_date)::DATE AS period_start, state,
           coalesce(if(category = 'P', amount, -amount), 0) AS payment,
           EXISTS (
               FROM policy_versions v JOIN vehicle_coverages USING (policy_ref)
               WHERE v.policy_number = m.policy_number AND txn_status = 'Committed'
                 AND name IN (SELECT code FROM code_lists WHERE code_type = 'RATE_GROUP')
                 AND txn_date IS NOT NULL AND txn_effective_date IS NOT NULL
                 AND date_trunc('month', greatest(txn_date::DATE, txn_effective_date)) = date_trunc('month', acc_date)
           ) AS reported
    FROM movements m
    WHERE acc_date IS NOT NULL AND category IN ('P', '1')
      AND company IN (SELECT code FROM code_lists WHERE code_type = 'COMPANY' AND is_valid)
)
SELECT period_start, state, count(*) AS movements, sum(payment)::DECIMAL(18,2) AS paid,
       count(*) FILTER (NOT reported) AS left_out_movements,
       sum(if(reported, 0, payment))::DECIMAL(18,2) AS left_out_paid
FROM marked
GROUP BY ALL
