WITH plans AS (
    SELECT policy_ref, plan, n
    FROM (SELECT policy_ref, if(json_valid(payplan_json), payplan_json, NULL)::JSON AS offered FROM policy_versions),
         unnest(offered->'$[*]') WITH ORDINALITY AS x(plan, n)
    WHERE (plan->>'$.IsSelected') = 'true'
),
listed AS (
    SELECT v.*, plan, true AS is_version,
           CASE WHEN txn_status = 'Committed' AND txn_type IN ('Policy', 'NEW') THEN 'New Business'
                WHEN txn_type = 'Reinstate'
                 AND (txn_status = 'Committed' OR txn_status = 'Voided' AND policy_status = 'Rescind')
                    THEN 'Reinstatement'
                WHEN txn_status = 'Voided' AND txn_type = 'Cancellation' THEN 'Pending Cancellation'
                WHEN txn_status = 'Voided' AND txn_type = 'Renewal' AND effective_date >= DATE '2025-06-15'
                    THEN 'Renewal Offered'
                WHEN coalesce(txn_status, '') NOT IN ('Committed', 'Voided')
                 AND policy_status = 'Pending Cancellation-Signed Application' THEN 'Cancellation Notice'
                ELSE txn_type END AS transaction_type,
           (SELECT TRY_CAST(i->>'$.DownPay' AS DECIMAL(18,2)) AS pay FROM unnest(plan->'$.Installments[*]') AS x(i)
            ORDER BY TRY_CAST(left(i->>'$.Date', 10) AS DATE) DESC NULLS LAST, pay DESC NULLS LAST
            LIMIT 1) AS plan_installment,
           CASE policy_status WHEN 'Pending Cancellation' THEN 0 WHEN 'Policy Cancelled' THEN effective_premium END
               AS premium_needed,
           CASE WHEN policy_status IN ('Pending Cancellation', 'Policy Cancelled')
                THEN coalesce(effective_date >= DATE '2025-06-30', false) END AS eligible
    FROM policy_versions v LEFT JOIN plans USING (policy_ref)
    UNION ALL BY NAME
    SELECT *, 'Expiration' AS transaction_type
    FROM policy_current WHERE policy_status = 'Expired' AND length(policy_number) >= 13
)
SELECT policy_number, transaction_type,
       concat(upper(first_name[1]), lower(first_name[2:]), ' ', upper(last_name[1]), lower(last_name[2:]))
           AS named_insured,
       effective_date, txn_effective_date, plan->>'$.PPDescription' AS plan_name, effective_premium,
       TRY_CAST(plan->>'$.DownPaymentAmount' AS DECIMAL(18,2)) AS plan_down_payment, plan_installment,
       if(is_version, annual_premium, NULL) AS revised_term_premium,
       if(is_version, effective_premium, NULL) AS additional_premium, reason, last_updated_on, premium_needed,
       CASE WHEN eligible THEN '' WHEN NOT eligible THEN 'Not ' END || 'Eligible for Reinstatement'
           AS reinstatement_status,
       concat(agency_name, ' (', agency_code, ')') AS agency_label,
       concat(agent_location, ' (', agent_code, ')') AS agent_label, agency_code,
       concat(agency_code, '-', agency_name, '-', agent_location) AS agency_key,
       strftime(last_updated_on, '%Y%m%d') AS date_id,
       coalesce(a.description || ' (' || a.code || ')', concat(agency_name, ' (', agency_code, ')')) AS master_agency,
       coalesce(l.description || ' (' || l.code || ')', concat(agency_name, ' (', agency_code, ')')) AS master_location
FROM listed
LEFT JOIN code_lists a ON a.code_type = 'AGENCY' AND a.code = agency_code
LEFT JOIN code_lists l ON l.code_type = 'AGENCY_LOCATION' AND l.maps_to = a.code
WHERE client = 'ALDER'
