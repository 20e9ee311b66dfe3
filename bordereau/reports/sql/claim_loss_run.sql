WITH movements AS (
    SELECT claim_number, policy_number, cov_code, acc_date,
           coalesce(amount, 0) * if(f.maps_to IN ('1', '2', '3', '4', '5', 'C', 'N', '^'), -1, 1) AS signed,
           if(f.maps_to IN ('P', '1'), signed, 0) AS paid, if(f.maps_to IN ('E', '2'), signed, 0) AS spent,
           if(f.maps_to IN ('S', '3', 'X', '4', 'Y', '5'), signed, 0) AS recovered,
           if(f.maps_to IN ('R', 'C', 'V', 'N', '%', '^'), signed, 0) AS reserved
    FROM claim_ledger JOIN code_lists f ON f.code_type = 'FINANCIAL_TYPE' AND f.code = opr_type
    WHERE claim_number IS NOT NULL AND acc_date < DATE '2025-07-15' AND sup_valid = '1' AND rev_trans_flg = '0'
      AND coalesce(approval_status, 'A') = 'A'
      AND company IN (SELECT code FROM code_lists WHERE code_type = 'COMPANY' AND is_valid)
),
claims AS (
    SELECT claim_number, policy_number, cov_code, count(*) AS movements, min(acc_date) AS first_booked,
           max(acc_date) AS last_booked, sum(paid - recovered)::DECIMAL(18,2) AS paid_loss,
           sum(spent)::DECIMAL(18,2) AS paid_expense, sum(recovered)::DECIMAL(18,2) AS recoveries,
           sum(reserved - recovered)::DECIMAL(18,2) AS incurred
    FROM movements
    GROUP BY ALL
)
SELECT c.*, v.policy_ref, v.agency_code,
       CASE WHEN v.policy_ref IS NULL THEN 'no_version'
            WHEN v.txn_type IN ('Cancellation', 'Cancel') THEN 'cancelled'
            WHEN v.expiration_date IS NULL OR v.expiration_date <= first_booked THEN 'expired'
            WHEN EXISTS (
                FROM vehicle_coverages l WHERE l.policy_ref = v.policy_ref AND l.name IN (c.cov_code, k.maps_to)
            ) THEN 'in_force'
            ELSE 'not_carried' END AS cover
FROM claims c
LEFT JOIN code_lists k ON k.code_type = 'COVERAGE' AND k.code = c.cov_code
LEFT JOIN policy_versions v
    ON v.policy_number = c.policy_number AND v.txn_status = 'Committed' AND v.txn_effective_date <= first_booked
QUALIFY row_number() OVER (
    PARTITION BY claim_number, c.policy_number, cov_code
    ORDER BY v.txn_effective_date DESC, v.txn_number DESC NULLS LAST, v.policy_ref DESC
) = 1
