WITH fees AS (
    SELECT *, (SELECT min(branch) FROM billing_accounts a WHERE a.account_number = e.account_number) AS branch
    FROM billing_entries e
    WHERE ledger = 'STATEMENT_FEE' AND entry_date >= DATE '2025-06-01' AND entry_date < DATE '2025-07-15'
)
SELECT if(entry_date < DATE '2025-07-01', 'scheduled', 'adhoc') AS run_kind, description AS state, fee_code,
       count(*) AS entries, sum(amount)::DECIMAL(18,2) AS total
FROM fees LEFT JOIN code_lists ON code_type = 'BRANCH' AND code = branch::VARCHAR
GROUP BY ALL
