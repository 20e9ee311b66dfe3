WITH movements AS (
    SELECT state, cov_code, claim_number, year(acc_date) = 2025 AS is_recent,
           CASE WHEN maps_to IN ('P', 'E', '3', '4', '5') THEN amount
                WHEN maps_to IN ('1', '2', 'S', 'X', 'Y') THEN -amount END AS outlay,
           CASE WHEN maps_to IN ('R', 'V', '%', '3', '4', '5') THEN amount
                WHEN maps_to IN ('C', 'N', '^', 'S', 'X', 'Y') THEN -amount END AS cost
    FROM claim_ledger JOIN code_lists ON code_type = 'FINANCIAL_TYPE' AND code = opr_type
    WHERE sup_valid = '1' AND rev_trans_flg = '0' AND coalesce(approval_status, 'A') = 'A'
      AND quarter(acc_date) = 2 AND year(acc_date) IN (2024, 2025)
)
SELECT state, cov_code, count(DISTINCT claim_number) FILTER (is_recent) AS claims,
       coalesce(sum(outlay) FILTER (is_recent), 0)::DECIMAL(18,2) AS paid,
       coalesce(sum(cost) FILTER (is_recent), 0)::DECIMAL(18,2) AS incurred,
       count(DISTINCT claim_number) FILTER (NOT is_recent) AS claims_year_before,
       coalesce(sum(outlay) FILTER (NOT is_recent), 0)::DECIMAL(18,2) AS paid_year_before,
       coalesce(sum(cost) FILTER (NOT is_recent), 0)::DECIMAL(18,2) AS incurred_year_before
FROM movements
GROUP BY ALL
