WITH changes AS (
    SELECT *, unnest(status_history, recursive := true)
    FROM (SELECT 'Version' AS source, * FROM policy_versions UNION ALL SELECT 'Policy', * FROM policy_current)
)
SELECT source,
       CASE WHEN trim(first_name || last_name, ' ') = '' THEN display_name
            ELSE first_name || ' ' || middle_name || ' ' || last_name END AS insured_name,
       policy_number, product, strftime(effective_date, '%m/%d/%Y') AS eff_date,
       min(changed_date) FILTER (new_status = 'Quote Indication') AS quote_indication_at,
       min(changed_date) FILTER (new_status = 'Submission') AS submitted_at,
       min(changed_date) FILTER (new_status = 'Quote Offered') AS quote_offered_at,
       min(changed_date) FILTER (new_status = 'Bind Request Awaiting UW Review') AS bind_requested_at,
       min(changed_date) FILTER (new_status = 'Application Approved') AS approved_at,
       min(changed_date) FILTER (new_status = 'Submission Declined') AS declined_at,
       min(changed_date) FILTER (new_status = 'Quote Expired') AS quote_expired_at,
       min(changed_date) FILTER (new_status = 'Policy In Force') AS in_force_at,
       min(changed_date) FILTER (new_status = 'Endorsement Initiated') AS endorsement_initiated_at,
       min(changed_date) FILTER (new_status = 'Policy In Force-Endorsed') AS endorsed_at,
       min(changed_date) FILTER (new_status = 'Cancellation Initiated') AS cancellation_initiated_at,
       min(changed_date) FILTER (new_status = 'Policy In Force-ReInstated') AS reinstated_at
FROM changes
GROUP BY source, first_name, middle_name, last_name, display_name, policy_number, effective_date, product
