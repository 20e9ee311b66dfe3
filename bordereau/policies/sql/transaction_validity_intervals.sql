SELECT policy_ref, policy_number, row_number() OVER timeline::INT AS position, txn_type,
       txn_effective_date AS valid_from, coalesce(lead(txn_effective_date) OVER timeline, expiration_date) AS valid_to,
       (valid_to - valid_from)::INT AS days, txn_effective_date < txn_date::DATE AS backdated
FROM policy_versions
WHERE txn_status = 'Committed' AND policy_number IS NOT NULL AND txn_effective_date IS NOT NULL
  AND txn_date < DATE '2025-08-01'
WINDOW timeline AS (PARTITION BY policy_number ORDER BY txn_effective_date, txn_number NULLS FIRST, policy_ref)
