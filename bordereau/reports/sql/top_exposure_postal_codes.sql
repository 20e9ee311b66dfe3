WITH standing AS (
    SELECT policy_number, policy_ref, txn_type, expiration_date
    FROM policy_versions
    WHERE txn_status = 'Committed' AND policy_number IS NOT NULL AND txn_effective_date <= DATE '2025-07-15'
    QUALIFY row_number() OVER (PARTITION BY policy_number
                               ORDER BY txn_effective_date DESC, txn_number DESC NULLS LAST, policy_ref DESC) = 1
),
units AS (
    SELECT policy_ref, unit_id, left(min(postal_code), 5) AS postal_code
    FROM vehicles
    WHERE status = 'Valid' AND is_deleted = '0' AND postal_code IS NOT NULL
    GROUP BY policy_ref, unit_id
),
lines AS (
    SELECT DISTINCT policy_ref, unit_id, description, premium
    FROM vehicle_coverages
    WHERE description IN ('COMP', 'COLL') AND premium > 0
),
areas AS (
    SELECT left(policy_number, 2) AS policy_state, postal_code, count(DISTINCT (policy_ref, unit_id)) AS vehicles,
           count(DISTINCT policy_number) AS policies, sum(premium)::DECIMAL(18,2) AS premium
    FROM standing JOIN units USING (policy_ref) JOIN lines USING (policy_ref, unit_id)
    WHERE txn_type <> 'Cancellation' AND expiration_date > DATE '2025-07-15'
    GROUP BY ALL
)
SELECT policy_state, row_number() OVER (PARTITION BY policy_state ORDER BY premium DESC, postal_code)::INT AS rank,
       postal_code, vehicles, policies, premium,
       premium::DOUBLE / sum(premium) OVER (PARTITION BY policy_state) AS state_share
FROM areas
QUALIFY rank <= 10
