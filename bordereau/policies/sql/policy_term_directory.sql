WITH policies AS (
    SELECT 1 AS source, policy_number, effective_date FROM policy_versions
    UNION SELECT 2, policy_number, effective_date FROM policy_current
),
named AS (
    SELECT *, regexp_replace(policy_number, '-[0-9]+\z', '') AS policy_num FROM policies
    UNION SELECT 3, NULL, effective_date, policy_num FROM billing_terms
    UNION SELECT 4, NULL, effective_date, policy_num FROM billing_transactions
    UNION SELECT 5, NULL, effective_date, policy_num FROM billing_entries WHERE ledger = 'COMMISSION'
)
SELECT policy_num, effective_date, min(policy_number) AS policy_number,
       bool_or(source = 1) AS in_versions, bool_or(source = 2) AS in_current, bool_or(source = 3) AS in_billing_terms,
       bool_or(source = 4) AS in_billing_transactions, bool_or(source = 5) AS in_commissions,
       CASE WHEN max(source) <= 2 THEN 'policy' WHEN min(source) >= 3 THEN 'billing' ELSE 'both' END AS known_to
FROM named
WHERE trim(policy_num, ' ') <> '' AND effective_date IS NOT NULL
GROUP BY policy_num, effective_date
