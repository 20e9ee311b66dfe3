WITH claims AS (
    SELECT policy_number, coalesce(sum(CASE WHEN maps_to IN ('R', 'V', '%', '3', '4', '5') THEN amount
                                            WHEN maps_to IN ('C', 'N', '^', 'S', 'X', 'Y') THEN -amount END), 0) AS cost
    FROM claim_ledger JOIN code_lists ON code_type = 'FINANCIAL_TYPE' AND code = opr_type
    WHERE sup_valid = '1' AND rev_trans_flg = '0' AND coalesce(approval_status, 'A') = 'A'
      AND policy_number IS NOT NULL AND claim_number IS NOT NULL
    GROUP BY policy_number, claim_number
),
policies AS (
    SELECT policy_number, count(*) AS large_claims, sum(cost)::DECIMAL(18,2) AS large_incurred
    FROM claims WHERE cost >= 25000 GROUP BY ALL
),
lines AS (
    SELECT policy_number, c.* FROM vehicle_coverages c JOIN policy_versions USING (policy_ref)
    WHERE txn_status = 'Committed'
)
SELECT policies.*, name AS coverage, count(DISTINCT unit_id) AS vehicles,
       coalesce(sum(effective_premium), 0)::DECIMAL(18,2) AS written_premium
FROM policies LEFT JOIN lines USING (policy_number)
GROUP BY ALL
