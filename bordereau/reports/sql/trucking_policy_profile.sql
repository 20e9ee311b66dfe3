WITH standing AS (
    SELECT *, nullif(expiration_date - effective_date, 0) AS term,
           CASE WHEN expiration_date IS NOT NULL THEN least(expiration_date, DATE '2025-07-15') END AS earned_until
    FROM policy_versions
    WHERE product = 'Trucking' AND policy_number IS NOT NULL AND trim(txn_status, ' ') = 'Committed'
      AND txn_effective_date < DATE '2025-07-15'
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY txn_number DESC NULLS LAST, policy_ref DESC) = 1
)
SELECT policy_number, policy_ref,
       (SELECT max(CASE WHEN plan = 'Settlement Deduction' THEN plan
                        WHEN plan IN ('Monthly', 'Weekly') OR plan LIKE '%Direct Bill%' THEN 'Direct Bill' ELSE '' END)
        FROM unnest(billing_plans) AS x(plan)) AS billing_plan,
       address.city, address.city_code AS state,
       (SELECT coalesce(string_agg(shown, ', ' ORDER BY name, shown), '')
        FROM (SELECT p.name, coalesce(if(upper(trim(p.name, ' ')) = 'OTHER', nullif(trim(p.other_name, ' '), ''), NULL),
                                      p.name) AS shown
              FROM unnest(providers) AS x(p))) AS provider_names
FROM standing
LEFT JOIN LATERAL (
    SELECT a.city, a.city_code FROM unnest(addresses) WITH ORDINALITY AS x(a, n)
    WHERE a.description = 'Company Address' AND a.segment_id IS NOT NULL
    ORDER BY a.segment_id DESC, n DESC LIMIT 1
) address ON true
