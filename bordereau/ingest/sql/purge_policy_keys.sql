WITH declined AS (
    SELECT policy_ref FROM policy_versions WHERE policy_status = 'Submission Declined'
    UNION SELECT policy_ref FROM policy_current WHERE policy_status = 'Submission Declined'
),
refs AS (
    SELECT 'policy_versions' AS table_name, policy_ref FROM policy_versions
    UNION ALL SELECT 'policy_current', policy_ref FROM policy_current
    UNION ALL SELECT 'vehicles', policy_ref FROM vehicles
    UNION ALL SELECT 'vehicle_coverages', policy_ref FROM vehicle_coverages
),
marked AS (SELECT *, policy_ref IN (FROM declined) AS removed FROM refs)
SELECT table_name, true AS has_key_column, count(policy_ref) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (NOT removed) AS rows_after, count(DISTINCT policy_ref) FILTER (NOT removed) AS refs_after
FROM unnest(['policy_versions', 'policy_current', 'vehicles', 'vehicle_coverages']) AS t(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'billing_terms', false, count(*), 0, count(*), NULL FROM billing_terms
