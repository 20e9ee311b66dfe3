WITH standing AS (
    SELECT day, policy_number, policy_ref,
           CASE WHEN txn_type IN ('Cancellation', 'Cancel') THEN 'cancelled'
                WHEN expiration_date IS NULL OR expiration_date <= day THEN 'expired' END AS ended
    FROM policy_versions, unnest([DATE '2025-03-31', DATE '2025-07-15']) AS d(day)
    WHERE txn_status = 'Committed' AND length(rtrim(policy_number, ' ')) >= 13 AND txn_effective_date <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, policy_number ORDER BY txn_effective_date DESC, txn_number DESC NULLS LAST, policy_ref DESC
    ) = 1
),
damage AS (
    SELECT DISTINCT policy_ref, unit_id, description, premium
    FROM vehicle_coverages
    SEMI JOIN (FROM vehicles WHERE status = 'Valid' AND is_deleted = '0' AND otc_deductible <> 'NoCov')
        USING (policy_ref, unit_id)
    WHERE description IN ('COMP', 'COLL') AND premium <> 0
),
both_days AS (
    SELECT policy_number, max(ended) FILTER (month(day) = 7) AS ended,
           count(DISTINCT unit_id) FILTER (month(day) = 3) AS opening_vehicles,
           coalesce(sum(premium) FILTER (month(day) = 3), 0)::DECIMAL(18,2) AS opening_premium,
           count(DISTINCT unit_id) FILTER (month(day) = 7) AS closing_vehicles,
           coalesce(sum(premium) FILTER (month(day) = 7), 0)::DECIMAL(18,2) AS closing_premium
    FROM standing s LEFT JOIN damage d ON d.policy_ref = s.policy_ref AND ended IS NULL
    GROUP BY policy_number
)
SELECT policy_number,
       CASE WHEN opening_vehicles = 0 THEN 'added'
            WHEN closing_vehicles = 0 THEN coalesce(ended, 'cover_removed')
            WHEN (opening_vehicles, opening_premium) = (closing_vehicles, closing_premium) THEN 'unchanged'
            ELSE 'changed' END AS movement,
       opening_vehicles, opening_premium, closing_vehicles, closing_premium,
       (closing_premium - opening_premium)::DECIMAL(18,2) AS premium_change
FROM both_days
WHERE opening_vehicles + closing_vehicles > 0
