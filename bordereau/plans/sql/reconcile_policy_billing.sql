WITH looked_up AS (
    SELECT b.*, nullif(t.number_io, '') AS entered, t.policy_num AS of_term,
           (SELECT min(policy_number) FROM policy_versions v
            WHERE regexp_replace(v.policy_number, '-[0-9]+$', '') = b.policy_num
              AND v.effective_date = b.effective_date) AS of_version
    FROM billing_transactions b
    LEFT JOIN billing_terms t ON t.policy_num = b.policy_num AND t.effective_date = b.effective_date
),
ledger AS (
    SELECT 'Policy' AS source, policy_number, effective_premium AS amount, txn_date AS transaction_date, effective_date
    FROM policy_versions
    WHERE txn_status = 'Committed' AND last_updated_on <= TIMESTAMP '2025-07-15 11:30:00'
      AND txn_type <> 'Non Renewals' AND policy_status IS NOT NULL
      AND policy_status NOT IN (SELECT code FROM code_lists WHERE code_type = 'UNBILLED_STATUS')
    UNION ALL
    SELECT 'Billing', coalesce(entered, of_version, of_term), premium, endorsement_date, effective_date
    FROM looked_up
    WHERE time_stamp <= TIMESTAMP '2025-07-15 11:30:00'
),
variances AS (
    SELECT policy_number, count(*) FILTER (source = 'Policy') AS policy_rows,
           count(*) FILTER (source = 'Billing') AS billing_rows,
           coalesce(sum(amount) FILTER (source = 'Policy'), 0)::DECIMAL(18,2) AS policy_total,
           coalesce(sum(amount) FILTER (source = 'Billing'), 0)::DECIMAL(18,2) AS billing_total,
           (policy_total - billing_total)::DECIMAL(18,2) AS variance,
           CASE WHEN variance = 0 THEN 'No Variance' WHEN abs(variance) < 10 THEN 'Low'
                WHEN abs(variance) < 100 THEN 'Medium' ELSE 'High' END AS variance_bucket
    FROM ledger
    WHERE policy_number IS NOT NULL
      AND policy_number NOT IN (SELECT code FROM code_lists WHERE code_type = 'RECON_EXCEPTION')
    GROUP BY policy_number
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, policy_number, amount
                                 ORDER BY transaction_date NULLS LAST, effective_date NULLS LAST)::INT AS occurrence
    FROM ledger
),
unmatched AS MATERIALIZED (
    SELECT n.*, variance, variance_bucket
    FROM numbered n JOIN variances USING (policy_number)
    WHERE abs(variance) >= 1 AND NOT EXISTS (
        FROM numbered o WHERE o.source <> n.source AND o.policy_number = n.policy_number
                          AND o.amount = n.amount AND o.occurrence = n.occurrence)
),
flagged AS (
    SELECT *, amount <> 0 AND EXISTS (FROM unmatched o WHERE o.policy_number = u.policy_number AND o.amount = -u.amount)
                  AS reversal
    FROM unmatched u
)
SELECT source, policy_number, amount, occurrence, transaction_date, effective_date, variance, variance_bucket,
       CASE WHEN reversal THEN 'Reversal'
            WHEN amount = 0 AND bool_or(reversal) OVER (PARTITION BY policy_number) THEN 'Zero Reversal'
            WHEN row_number() OVER (PARTITION BY source, policy_number, amount, transaction_date, effective_date
                                    ORDER BY occurrence) > 1 THEN 'Duplicate'
            ELSE 'True Mismatch' END AS category
FROM flagged
