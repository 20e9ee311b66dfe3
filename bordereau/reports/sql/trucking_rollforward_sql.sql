WITH standing AS (
    SELECT day, policy_number, account_number, annual_premium AS written, (100 * annual_premium)::BIGINT AS cents,
           nullif(expiration_date - effective_date, 0) AS term, least(expiration_date, day) - effective_date AS days
    FROM policy_versions JOIN (VALUES (DATE '2025-01-01'), (DATE '2025-07-15')) AS d(day) ON txn_effective_date < day
    WHERE product = 'Trucking' AND policy_number IS NOT NULL AND trim(txn_status, ' ') = 'Committed'
    QUALIFY row_number() OVER (PARTITION BY day, policy_number ORDER BY txn_number DESC NULLS LAST, policy_ref DESC) = 1
),
statements AS (
    SELECT *, (round(cents * days / term) / 100)::DECIMAL(18,2) AS earned,
           (round(cents * (term - days) / term) / 100)::DECIMAL(18,2) AS unearned
    FROM standing
)
SELECT c.policy_number, if(o.day IS NULL, 0, o.unearned) AS opening_unearned,
       c.written - if(o.day IS NULL, 0, o.written) AS written, c.earned - if(o.day IS NULL, 0, o.earned) AS earned,
       c.unearned AS closing_unearned, c.account_number,
       (SELECT coalesce(max(balance), 0) FROM billing_accounts a WHERE a.account_number = c.account_number)
           AS account_balance
FROM statements c LEFT JOIN statements o ON o.policy_number = c.policy_number AND o.day < c.day
WHERE c.day = DATE '2025-07-15'
