WITH steps AS (
    SELECT policy_number, policy_ref, lag(policy_ref) OVER history AS previous_ref, txn_type, txn_effective_date
    FROM policy_versions WHERE txn_status = 'Committed' AND policy_number IS NOT NULL
    WINDOW history AS (PARTITION BY policy_number ORDER BY txn_number NULLS FIRST, policy_ref)
    QUALIFY previous_ref IS NOT NULL
),
covers AS (
    SELECT policy_ref AS ref, unit_id, name AS coverage, coalesce(sum(annual_premium), 0)::DECIMAL(18,2) AS premium
    FROM vehicle_coverages SEMI JOIN (FROM vehicles WHERE is_deleted = '0') USING (policy_ref, unit_id)
    WHERE name IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT policy_ref, unit_id, coverage, old.premium AS old_premium, new.premium AS new_premium
    FROM (FROM steps JOIN covers ON ref = previous_ref) old
    FULL JOIN (FROM steps JOIN covers ON ref = policy_ref) new USING (policy_ref, unit_id, coverage)
)
SELECT steps.*, unit_id, coverage,
       CASE WHEN count(old_premium) OVER vehicle = 0 THEN 'vehicle_added'
            WHEN count(new_premium) OVER vehicle = 0 THEN 'vehicle_removed'
            WHEN old_premium IS NULL THEN 'coverage_added'
            WHEN new_premium IS NULL THEN 'coverage_dropped'
            ELSE 'repriced' END AS change_kind,
       old_premium, new_premium
FROM steps JOIN compared USING (policy_ref)
WINDOW vehicle AS (PARTITION BY policy_ref, unit_id)
QUALIFY old_premium IS DISTINCT FROM new_premium
