WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY policy_number, oos_group
                  ORDER BY txn_number DESC NULLS LAST, if(txn_status = 'Committed', 0, 1), policy_ref DESC) AS place
    FROM policy_versions
    WHERE policy_number IS NOT NULL AND oos_group IS NOT NULL
)
SELECT policy_number, oos_group, policy_ref, txn_number, txn_status, effective_premium,
       count(*) OVER changes - 1 AS superseded,
       coalesce(sum(effective_premium) FILTER (place > 1 AND txn_status = 'Committed') OVER changes, 0)::DECIMAL(18,2)
           AS superseded_premium
FROM ranked
WINDOW changes AS (PARTITION BY policy_number, oos_group)
QUALIFY place = 1
