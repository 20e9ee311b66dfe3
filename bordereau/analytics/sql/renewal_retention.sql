WITH taken AS (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY txn_number NULLS FIRST, policy_ref) AS n,
           count(*) OVER (PARTITION BY policy_number) AS versions,
           regexp_extract(policy_number, '-([0-9]{1,9})$', 1) AS suffix
    FROM policy_versions
    WHERE trim(txn_status, ' ') = 'Committed' AND policy_number IS NOT NULL
),
due AS (
    SELECT *, if(suffix = '', policy_number || '-1',
                 left(policy_number, -length(suffix)) || (TRY_CAST(suffix AS BIGINT) + 1)) AS successor
    FROM taken
    WHERE n = versions AND expiration_date < DATE '2025-07-15'
      AND coalesce(txn_type, '') NOT IN ('Cancellation', 'Cancel')
)
SELECT date_trunc('month', d.expiration_date)::DATE AS expiry_month, left(d.policy_number, 2) AS policy_state,
       d.product, count(*) AS due_terms, count(s.n) AS renewed_terms, count(s.n) / count(*) AS retention,
       coalesce(sum(d.annual_premium) FILTER (s.n = 1), 0)::DECIMAL(18,2) AS expiring_premium,
       coalesce(sum(s.annual_premium), 0)::DECIMAL(18,2) AS renewal_premium
FROM due d LEFT JOIN taken s ON s.policy_number = d.successor AND s.n = 1
GROUP BY ALL
