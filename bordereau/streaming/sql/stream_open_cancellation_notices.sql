WITH events AS (
    SELECT policy_number, txn_date, txn_effective_date, txn_number, policy_ref,
           CASE WHEN txn_type = 'Reinstate' AND trim(txn_status, ' ') = 'Committed' THEN 'reinstated'
                WHEN txn_type = 'Reinstate' THEN 'rescinded'
                WHEN trim(txn_status, ' ') = 'Committed' THEN 'cancelled'
                ELSE 'notice_open' END AS state
    FROM policy_versions
    WHERE policy_number IS NOT NULL AND txn_date IS NOT NULL AND txn_type IN ('Cancellation', 'Cancel', 'Reinstate')
)
SELECT policy_number, state, txn_date AS since, txn_effective_date AS takes_effect,
       count(*) FILTER (state = 'notice_open') OVER (PARTITION BY policy_number) AS notices
FROM events
QUALIFY row_number() OVER (PARTITION BY policy_number
                           ORDER BY txn_date DESC, txn_number DESC NULLS LAST, policy_ref DESC) = 1
