WITH events AS (
    SELECT *, lead(if(txn_type = 'Reinstate', txn_effective_date, NULL))
                  OVER (PARTITION BY policy_number ORDER BY txn_number NULLS FIRST, policy_ref) AS reinstated_on
    FROM policy_versions
    WHERE policy_number IS NOT NULL AND txn_effective_date IS NOT NULL AND trim(txn_status, ' ') = 'Committed'
      AND txn_type IN ('Cancellation', 'Cancel', 'Reinstate')
)
SELECT policy_ref, policy_number, reason, txn_effective_date AS cancelled_on, reinstated_on,
       (reinstated_on - txn_effective_date)::INT AS gap_days, coalesce(gap_days <= 15, false) AS within_15_days
FROM events
WHERE txn_type <> 'Reinstate'
