WITH plans AS (
    SELECT policy_ref, plan, n
    FROM (SELECT policy_ref, if(json_valid(payplan_json), payplan_json, NULL)::JSON AS offered FROM policy_versions),
         unnest(offered->'$[*]') WITH ORDINALITY AS x(plan, n)
    WHERE (plan->>'$.IsSelected') = 'true'
)
SELECT policy_ref, l.code AS location_code, policy_number, policy_status, effective_date, txn_effective_date,
       (SELECT plan->>'$.PPDescription' FROM plans p WHERE p.policy_ref = v.policy_ref ORDER BY n LIMIT 1) AS pay_plan,
       concat(first_name, ' ', last_name) AS named_insured, concat(agency_name, ' (', agency_code, ')') AS agency_label,
       concat(agent_location, ' (', agent_code, ')') AS agent_label,
       coalesce(a.description || ' (' || a.code || ')', concat(agency_name, ' (', agency_code, ')')) AS master_agency,
       coalesce(l.description || ' (' || l.code || ')', concat(agency_name, ' (', agency_code, ')')) AS master_location,
       strftime(effective_date, '%Y%m%d') AS date_id,
       EXISTS (FROM policy_current c WHERE c.policy_number = v.policy_number
                                       AND c.policy_status IN ('Policy Cancelled', 'Active Policy'))::INT
           AS cancelled_flag
FROM policy_versions v
LEFT JOIN code_lists a ON a.code_type = 'AGENCY' AND a.code = agency_code
LEFT JOIN code_lists l ON l.code_type = 'AGENCY_LOCATION' AND l.maps_to = a.code
WHERE client = 'ALDER' AND trim(policy_number, ' ') <> ''
