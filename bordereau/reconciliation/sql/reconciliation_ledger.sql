SELECT 'Policy' AS source, policy_number, account_number, effective_date, txn_number AS sequence_no,
       txn_date AS transaction_date, txn_type AS transaction_type, effective_premium AS amount,
       annual_premium AS term_premium,
       coalesce(list_sum([f.amount FOR f IN fees]), 0)::DECIMAL(18,2) AS fees_and_taxes
FROM policy_versions
WHERE txn_status = 'Committed' AND last_updated_on <= TIMESTAMP '2025-07-15 11:30:00'
  AND txn_type <> 'Non Renewals' AND policy_status IS NOT NULL
  AND policy_status NOT IN (SELECT code FROM code_lists WHERE code_type = 'UNBILLED_STATUS')
UNION ALL
SELECT 'Billing',
       coalesce(nullif(t.number_io, ''),
                (SELECT min(policy_number) FROM policy_versions v
                 WHERE regexp_replace(v.policy_number, '-[0-9]+$', '') = b.policy_num
                   AND v.effective_date = b.effective_date),
                t.policy_num),
       b.account_number, b.effective_date, endorsement, endorsement_date, description, premium, total_premium_on_term,
       list_sum([0, fee1, fee2, fee3, fee4, fee5, fee6, fee7, fee8, fee9, fee10, tax1, tax2, tax3, tax4, tax5, tax6])
           ::DECIMAL(18,2)
FROM billing_transactions b
LEFT JOIN billing_terms t ON t.policy_num = b.policy_num AND t.effective_date = b.effective_date
LEFT JOIN code_lists ON code_type = 'STATUS_REASON' AND code = status_reason::VARCHAR
WHERE time_stamp <= TIMESTAMP '2025-07-15 11:30:00'
