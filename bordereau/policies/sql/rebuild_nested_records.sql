WITH units AS (
    SELECT policy_ref, unit_id, {'city': city, 'postal_code': postal_code} AS garaging
    FROM vehicles
    WHERE unit_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_ref, unit_id
                               ORDER BY postal_code DESC NULLS LAST, city DESC NULLS LAST) = 1
),
lists AS (
    SELECT policy_ref, unit_id, list({'name': name, 'annual_premium': premium} ORDER BY name) AS coverages
    FROM (SELECT policy_ref, unit_id, name, sum(annual_premium)::DECIMAL(18,2) AS premium
          FROM vehicle_coverages WHERE name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT policy_ref, unit_id,
       {'number': policy_number,
        'transaction': {'number': txn_number, 'type': txn_type, 'status': txn_status, 'remarks': NULL::VARCHAR}}
           AS policy,
       garaging, coalesce(coverages, []) AS coverages
FROM units JOIN policy_versions USING (policy_ref) LEFT JOIN lists USING (policy_ref, unit_id)
