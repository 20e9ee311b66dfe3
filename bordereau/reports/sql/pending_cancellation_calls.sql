WITH due AS (
    SELECT *, concat(' ', first_name, ' ', last_name) AS padded
    FROM policy_current
    WHERE txn_effective_date >= DATE '2025-06-15'
      AND policy_status IN ('Active Policy', 'Pending Cancellation', 'Pending Cancellation-Signed Application',
                            'Cancellation Signature Pending', 'Policy Cancelled')
)
SELECT DISTINCT policy_ref, c.value AS phone, policy_number, policy_status,
       array_to_string([if(regexp_matches(padded[i - 1], '\pL'), lower(padded[i]), upper(padded[i]))
                        FOR i IN generate_series(2, length(padded))], '') AS insured_name,
       effective_date, expiration_date, txn_effective_date, reason, agent_code, description AS agency_city
FROM due
JOIN unnest(communications) AS x(c) ON c.type = 'PhNo'
LEFT JOIN code_lists ON code_type = 'AGENCY_LOCATION' AND code = agent_code
