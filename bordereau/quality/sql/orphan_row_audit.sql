WITH children AS (
    SELECT 'coverage_version' AS check_name, json_array(policy_ref) AS key,
           EXISTS (FROM policy_versions p WHERE p.policy_ref = c.policy_ref) AS found
    FROM vehicle_coverages c
    UNION ALL
    SELECT 'coverage_vehicle', json_array(policy_ref, unit_id),
           EXISTS (FROM vehicles p WHERE p.policy_ref = c.policy_ref AND p.unit_id = c.unit_id)
    FROM vehicle_coverages c
    UNION ALL
    SELECT 'claim_policy', json_array(policy_number),
           EXISTS (FROM policy_versions p WHERE p.policy_number = c.policy_number)
    FROM claim_ledger c
    UNION ALL
    SELECT 'transaction_term', json_array(policy_num, effective_date),
           EXISTS (FROM billing_terms p WHERE p.policy_num = c.policy_num AND p.effective_date = c.effective_date)
    FROM billing_transactions c
    UNION ALL
    SELECT 'term_link', json_array(account_number, policy_num),
           EXISTS (FROM billing_accounts p WHERE p.account_number = c.account_number AND p.policy_num = c.policy_num)
    FROM billing_terms c
    UNION ALL
    SELECT 'entry_account', json_array(account_number),
           EXISTS (FROM billing_accounts p WHERE p.account_number = c.account_number)
    FROM billing_entries c
)
SELECT check_name, count(key) AS child_rows, count(*) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM unnest(['coverage_version', 'coverage_vehicle', 'claim_policy', 'transaction_term', 'term_link', 'entry_account'])
    AS checks(check_name)
LEFT JOIN children USING (check_name)
GROUP BY check_name
