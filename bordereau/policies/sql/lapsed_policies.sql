WITH split AS (
    SELECT *, regexp_replace(policy_number, '-[0-9]{1,9}$', '') AS base_number,
           coalesce(TRY_CAST(regexp_extract(policy_number, '-([0-9]{1,9})$', 1) AS INT), 0) AS renewal_no
    FROM policy_current
    WHERE length(policy_number) >= 13 AND bind_date IS NOT NULL
)
SELECT base_number, policy_number, renewal_no, count(DISTINCT renewal_no) OVER (PARTITION BY base_number) AS terms,
       expiration_date, (DATE '2025-07-15' - expiration_date)::INT AS days_lapsed, agency_code, annual_premium
FROM split
QUALIFY row_number() OVER (PARTITION BY base_number
                           ORDER BY renewal_no DESC, txn_number DESC NULLS LAST, policy_ref DESC) = 1
    AND policy_status = 'Expired'
