WITH movements AS (
    SELECT m.*, t.maps_to AS category
    FROM claim_ledger m JOIN code_lists t ON t.code_type = 'FINANCIAL_TYPE' AND t.code = opr_type
    WHERE sup_valid = '1' AND rev_trans_flg = '0' AND coalesce(approval_status, 'A') = 'A'
),
terms AS (
    SELECT policy_number, max(agency_code) AS agency_code, bool_or(txn_type = 'Cancellation') AS cancelled,
           sum(effective_premium) FILTER (txn_type <> 'Cancellation') AS gross, sum(effective_premium) AS net,
           (SELECT sum(CASE WHEN category IN ('P', 'E', '3', '4', '5') THEN amount
                            WHEN category IN ('1', '2', 'S', 'X', 'Y') THEN -amount END)
            FROM movements m WHERE m.policy_number = v.policy_number) AS losses
    FROM policy_versions v
    WHERE txn_status = 'Committed' AND product = 'Personal Auto' AND policy_number IS NOT NULL
    GROUP BY policy_number
)
SELECT agency_code, description AS agency_name, count(*) AS terms, count(*) FILTER (cancelled) AS cancelled_terms,
       coalesce(sum(gross), 0)::DECIMAL(18,2) AS grosswritten, coalesce(sum(net), 0)::DECIMAL(18,2) AS netwritten,
       coalesce(sum(losses), 0)::DECIMAL(18,2) AS paid,
       coalesce(sum(losses)::DOUBLE / nullif(sum(gross), 0), 0) AS loss_ratio
FROM terms LEFT JOIN code_lists ON code_type = 'AGENCY' AND code = agency_code
GROUP BY ALL
