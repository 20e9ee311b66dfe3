SELECT entry_id, b.description AS state, e.policy_num, insured_name, e.effective_date,
       rtrim(g.description, ' ') AS agency,
       if(EXISTS (FROM billing_transactions x WHERE x.policy_num = e.policy_num AND status = 3 AND status_reason = 5),
          'Renewal', 'New') AS new_or_renewal,
       p.description AS pay_plan, paid_premium, commission_percent, amount AS commission_amount,
       (SELECT sum(x.amount) FROM billing_entries x
        WHERE x.ledger = 'PAYMENT' AND x.account_number = e.account_number AND x.entry_date = e.entry_date
          AND x.updated = 1 AND x.batch_type IN (SELECT code FROM code_lists WHERE code_type = 'PAYMENT_BATCH')
       )::DECIMAL(18,2) AS amount_paid,
       entry_date AS payment_date
FROM billing_entries e
JOIN billing_accounts a ON a.account_number = e.account_number AND a.policy_num = e.policy_num
JOIN billing_terms t ON t.policy_num = e.policy_num AND t.effective_date = e.effective_date
JOIN code_lists b ON b.code_type = 'BRANCH' AND b.code = branch::VARCHAR
JOIN code_lists g ON g.code_type = 'BILLING_AGENT' AND g.code = agent_code
JOIN code_lists p ON p.code_type = 'PAY_PLAN' AND p.code = t.pay_plan::VARCHAR
WHERE ledger = 'COMMISSION'
