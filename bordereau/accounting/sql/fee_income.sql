WITH months AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(DATE '2024-06-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS g(m)
),
billed AS (
    SELECT a.policy_num AS policy_number, entry_date, amount, fee_code
    FROM billing_entries e JOIN billing_accounts a USING (account_number)
    WHERE policy_condition = 1 AND is_valid = 1 AND is_waived <> 1
      AND (ledger = 'BILLING_FEE' AND fee_code IN (2, 4, 5)
           OR ledger = 'STATEMENT_FEE' AND fee_code IN (1, 3) AND is_reversed <> 1)
),
charges AS (
    SELECT policy_number, txn_date::DATE AS day, f.amount, if(f.code = 'TRAVELCLUB', 'ADD', f.code) AS fee_code,
           f.description
    FROM policy_versions, unnest(fees) AS x(f)
    WHERE txn_status = 'Committed' AND f.code <> 'INSFEE'
    UNION ALL
    SELECT policy_number, entry_date, amount, ['INSFEE', 'NSF', 'EFT', 'RNS', 'LAT'][fee_code],
           ['Installment Fee', 'Non-Sufficient Funds Fee', 'EFT Fee', 'Reinstatement Fee', 'Late Fee'][fee_code]
    FROM billed
)
SELECT period_start, left(policy_number, 2) AS policy_state, fee_code, count(*) AS charges,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS fees
FROM charges JOIN months ON day >= period_start AND day < period_end
GROUP BY ALL
