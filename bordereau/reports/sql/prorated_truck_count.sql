WITH standing AS (
    SELECT *, nullif(expiration_date - effective_date, 0) AS term,
           CASE WHEN expiration_date IS NOT NULL THEN least(expiration_date, DATE '2025-07-15') END AS earned_until
    FROM policy_versions
    WHERE product = 'Trucking' AND policy_number IS NOT NULL AND trim(txn_status, ' ') = 'Committed'
      AND txn_effective_date < DATE '2025-07-15'
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY txn_number DESC NULLS LAST, policy_ref DESC) = 1
),
counted AS (
    SELECT *, (SELECT count(*) FROM vehicles v WHERE v.policy_ref = s.policy_ref AND status IN ('Active', 'Valid'))
                  AS trucks,
           CASE WHEN txn_type IN ('Cancellation', 'Cancel') THEN txn_effective_date END AS cancellation_date
    FROM standing s
)
SELECT policy_number, policy_ref, trucks,
       if(txn_type = 'Endorsement' AND effective_premium_with_fees <> 0, txn_effective_date, effective_date)
           AS start_date,
       coalesce(cancellation_date, earned_until) AS stop_date, cancellation_date,
       coalesce(round(100 * trucks * (stop_date - start_date) / term) / 100, 0)::DECIMAL(18,2) AS prorated_trucks
FROM counted
