WITH amounts AS (
    SELECT 'Policy' AS side, regexp_replace(policy_number, '-[0-9]+$', '') AS policy_num, effective_date,
           effective_premium AS amount
    FROM policy_versions WHERE txn_status = 'Committed'
    UNION ALL
    SELECT 'Billing', policy_num, effective_date, premium FROM billing_transactions
),
written AS (SELECT * EXCLUDE (side) FROM amounts WHERE side = 'Policy'),
billed AS (SELECT * EXCLUDE (side) FROM amounts WHERE side = 'Billing'),
sides AS (
    SELECT side, policy_num, effective_date, count(*) AS n, sum(amount) AS net, sum(greatest(amount, 0)) AS positive,
           min(amount) < 0 AND max(amount) > 0 AS both_signs
    FROM (SELECT 'Policy' AS side, * FROM (FROM written EXCEPT ALL FROM billed)
          UNION ALL SELECT 'Billing', * FROM (FROM billed EXCEPT ALL FROM written))
    WHERE policy_num IS NOT NULL AND effective_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY side, policy_num, effective_date
)
SELECT policy_num, effective_date, sum(if(side = 'Policy', n, 0))::BIGINT AS policy_unmatched,
       sum(if(side = 'Billing', n, 0))::BIGINT AS billing_unmatched, sum(positive)::DECIMAL(18,2) AS reversed_amount
FROM sides
GROUP BY policy_num, effective_date
HAVING bool_and(net = 0) AND bool_or(both_signs)
