SELECT policy_number, count(*) AS current_rows,
       string_agg(DISTINCT policy_status, ', ' ORDER BY policy_status) AS statuses,
       bool_or(policy_status = 'Policy Cancelled') AS has_cancelled,
       bool_or(code IS NULL) AND NOT has_cancelled AS counts_as_active,
       bool_or(oos_group IS NOT NULL) AS out_of_sequence
FROM policy_current LEFT JOIN code_lists ON code_type = 'INACTIVE_STATUS' AND code = policy_status
WHERE policy_status IS NOT NULL AND trim(policy_number, ' ') <> ''
GROUP BY policy_number
HAVING count(DISTINCT policy_status) > 1
