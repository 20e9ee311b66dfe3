WITH movements AS (
    SELECT m.*, t.maps_to AS category
    FROM claim_ledger m JOIN code_lists t ON t.code_type = 'FINANCIAL_TYPE' AND t.code = opr_type
    WHERE sup_valid = '1' AND rev_trans_flg = '0' AND coalesce(approval_status, 'A') = 'A'
),
dated AS (
    SELECT *, date_trunc('month', min(acc_date) OVER (PARTITION BY claim_number))::DATE AS report_month
    FROM movements
    WHERE claim_number IS NOT NULL AND acc_date < DATE '2025-08-01'
),
aged AS (
    SELECT *, date_diff('month', report_month, acc_date) <= age AS known, if(known, coalesce(amount, 0), 0) AS a
    FROM dated, generate_series(0, date_diff('month', report_month, DATE '2025-07-01')) AS g(age)
)
SELECT report_month, cov_code, age::INT AS age, count(DISTINCT claim_number) FILTER (known) AS claims,
       sum(CASE WHEN category IN ('P', 'E', '3', '4', '5') THEN a
                WHEN category IN ('1', '2', 'S', 'X', 'Y') THEN -a ELSE 0 END)::DECIMAL(18,2) AS paid,
       sum(CASE WHEN category IN ('R', 'V', '%', '3', '4', '5') THEN a
                WHEN category IN ('C', 'N', '^', 'S', 'X', 'Y') THEN -a ELSE 0 END)::DECIMAL(18,2) AS incurred
FROM aged
GROUP BY ALL
