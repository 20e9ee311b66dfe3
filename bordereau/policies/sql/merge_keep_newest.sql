SELECT policy_number, txn_number, origin, policy_ref, policy_status, annual_premium, last_updated_on,
       count(*) OVER (PARTITION BY policy_number, txn_number) - 1 AS dropped
FROM (SELECT 'versions' AS origin, * FROM policy_versions UNION ALL SELECT 'current', * FROM policy_current)
QUALIFY row_number() OVER (PARTITION BY policy_number, txn_number
                           ORDER BY origin, last_updated_on DESC NULLS LAST, policy_ref DESC) = 1
