WITH terms AS (FROM billing_terms QUALIFY effective_date = max(effective_date) OVER (PARTITION BY policy_num)),
suspense AS (
    SELECT account_number, amount FROM billing_entries WHERE ledger = 'SUSPENSE'
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY sequence_no DESC NULLS LAST, entry_id DESC) = 1
),
postings AS (
    SELECT policy_num, effective_date, status_reason, insured_fullname FROM billing_transactions
    QUALIFY row_number() OVER (PARTITION BY policy_num, effective_date
                               ORDER BY endorsement_date DESC NULLS LAST, endorsement DESC NULLS LAST,
                                        status_reason DESC NULLS LAST, insured_fullname DESC NULLS LAST) = 1
)
SELECT t.policy_num, t.account_number, strftime(t.effective_date, '%m/%d/%Y') AS effective_date,
       insured_fullname AS insured_name, p.description AS pay_plan,
       if(status_reason = 5, 'Renewal', 'New') AS new_or_renewal, b.description AS billing_status,
       coalesce(balance, 0) AS current_balance, -amount AS suspense_amount
FROM terms t
JOIN suspense s ON s.account_number = t.account_number
JOIN code_lists p ON p.code_type = 'PAY_PLAN' AND p.code = t.pay_plan::VARCHAR
LEFT JOIN billing_accounts a ON a.account_number = t.account_number AND a.policy_num = t.policy_num
LEFT JOIN code_lists b ON b.code_type = 'BILL_STATUS' AND b.code = a.billing_status::VARCHAR
LEFT JOIN postings x ON x.policy_num = t.policy_num AND x.effective_date = t.effective_date
WHERE t.pay_plan <> 1 AND coalesce(balance, 0) <= 0 AND amount > 0
