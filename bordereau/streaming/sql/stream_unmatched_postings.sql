WITH postings AS (
    SELECT 'Policy' AS source, regexp_replace(policy_number, '-[0-9]+$', '') AS policy_num, effective_date,
           effective_premium AS amount, last_updated_on AS posted_at, policy_ref
    FROM policy_versions
    WHERE txn_status = 'Committed' AND txn_type <> 'Non Renewals' AND policy_status IS NOT NULL
      AND policy_status NOT IN (SELECT code FROM code_lists WHERE code_type = 'UNBILLED_STATUS')
    UNION ALL
    SELECT 'Billing', policy_num, effective_date, premium, time_stamp, NULL FROM billing_transactions
)
FROM postings p
WHERE posted_at <= TIMESTAMP '2025-07-15 11:30:00' AND NOT EXISTS (
    FROM postings o
    WHERE o.source <> p.source AND o.policy_num = p.policy_num AND o.effective_date = p.effective_date
      AND o.amount = p.amount
      AND o.posted_at BETWEEN p.posted_at - INTERVAL 30 MINUTES AND p.posted_at + INTERVAL 30 MINUTES
)
