WITH movements AS (
    SELECT account_number, endorsement_date AS day,
           list_sum([premium, fee1, fee2, fee3, fee4, fee5, fee6, fee7, fee8, fee9, fee10,
                     tax1, tax2, tax3, tax4, tax5, tax6]) AS amount
    FROM billing_transactions
    UNION ALL
    SELECT account_number, entry_date, -amount
    FROM billing_entries
    WHERE ledger = 'PAYMENT' AND updated = 1
      AND batch_type IN (SELECT code FROM code_lists WHERE code_type = 'PAYMENT_BATCH')
),
settled AS (
    SELECT account_number, DATE '2025-07-15' - day AS age, amount,
           sum(greatest(amount, 0)) OVER (PARTITION BY account_number ORDER BY day ROWS UNBOUNDED PRECEDING)
               + sum(least(amount, 0)) OVER (PARTITION BY account_number) AS uncovered
    FROM movements
    WHERE account_number IS NOT NULL AND amount IS NOT NULL AND day <= DATE '2025-07-15'
),
open_charges AS (SELECT *, least(amount, uncovered) AS due FROM settled WHERE amount > 0 AND uncovered > 0)
SELECT account_number, sum(due)::DECIMAL(18,2) AS balance,
       sum(if(age > 90, due, 0))::DECIMAL(18,2) AS over_90_days,
       sum(if(age BETWEEN 61 AND 90, due, 0))::DECIMAL(18,2) AS days_61_to_90,
       sum(if(age BETWEEN 31 AND 60, due, 0))::DECIMAL(18,2) AS days_31_to_60,
       sum(if(age <= 30, due, 0))::DECIMAL(18,2) AS up_to_30_days
FROM open_charges
GROUP BY account_number
