WITH movements AS (
    SELECT cov_code, acc_date,
           date_trunc('month', min(acc_date) OVER (PARTITION BY claim_number))::DATE AS report_month,
           CASE WHEN t.maps_to IN ('P', 'E', '3', '4', '5') THEN amount
                WHEN t.maps_to IN ('1', '2', 'S', 'X', 'Y') THEN -amount END AS paid,
           CASE WHEN t.maps_to IN ('R', 'V', '%', '3', '4', '5') THEN amount
                WHEN t.maps_to IN ('C', 'N', '^', 'S', 'X', 'Y') THEN -amount END AS incurred
    FROM claim_ledger JOIN code_lists t ON t.code_type = 'FINANCIAL_TYPE' AND t.code = opr_type
    WHERE sup_valid = '1' AND rev_trans_flg = '0' AND coalesce(approval_status, 'A') = 'A'
      AND claim_number IS NOT NULL AND acc_date < DATE '2025-07-01'
),
cells AS (
    SELECT report_month, cov_code, age,
           coalesce(sum(paid) FILTER (date_diff('month', report_month, acc_date) <= age), 0) AS paid,
           coalesce(sum(incurred), 0) AS incurred
    FROM movements, generate_series(0, date_diff('month', report_month, DATE '2025-06-01')) AS g(age)
    GROUP BY ALL
),
factors AS (
    SELECT a.cov_code, a.age, if(sum(a.paid) > 0 AND sum(b.paid) > 0, sum(b.paid) / sum(a.paid), 1) AS factor
    FROM cells a
    JOIN cells b ON b.report_month = a.report_month AND b.cov_code IS NOT DISTINCT FROM a.cov_code AND b.age = a.age + 1
    GROUP BY ALL
),
developed AS (
    SELECT c.*, TRY_CAST(coalesce(product(factor ORDER BY f.age DESC), 1) AS DECIMAL(18,6)) AS to_ultimate
    FROM cells c LEFT JOIN factors f ON f.cov_code IS NOT DISTINCT FROM c.cov_code AND f.age >= c.age
    WHERE c.age = date_diff('month', report_month, DATE '2025-06-01')
    GROUP BY ALL
)
SELECT report_month, cov_code, age::INT AS age, paid::DECIMAL(18,2) AS paid, incurred::DECIMAL(18,2) AS incurred,
       to_ultimate, TRY_CAST(round(developed.paid * to_ultimate, 2) AS DECIMAL(18,2)) AS ultimate,
       (ultimate - developed.paid)::DECIMAL(18,2) AS unpaid
FROM developed
