WITH amounts AS (
    SELECT 'Policy' AS side, regexp_replace(policy_number, '-[0-9]+$', '') AS policy_num, effective_date,
           effective_premium AS amount
    FROM policy_versions WHERE txn_status = 'Committed'
    UNION ALL
    SELECT 'Billing', policy_num, effective_date, premium FROM billing_transactions
)
SELECT policy_num, effective_date, count(*) FILTER (side = 'Policy') AS policy_rows,
       count(*) FILTER (side = 'Billing') AS billing_rows,
       coalesce(sum(amount) FILTER (side = 'Policy'), 0)::DECIMAL(18,2) AS policy_total,
       coalesce(sum(amount) FILTER (side = 'Billing'), 0)::DECIMAL(18,2) AS billing_total,
       (policy_total - billing_total)::DECIMAL(18,2) AS variance
FROM amounts
WHERE policy_num IS NOT NULL AND effective_date IS NOT NULL
GROUP BY policy_num, effective_date
HAVING abs(variance) >= 1
