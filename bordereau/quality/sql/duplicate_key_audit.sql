WITH items AS (
    SELECT 'vehicle' AS check_name, policy_ref, unit_id AS key_1, NULL AS key_2, to_json(v) AS content FROM vehicles v
    UNION ALL SELECT 'coverage', policy_ref, unit_id, name, to_json(c) FROM vehicle_coverages c
    UNION ALL SELECT 'rate', policy_ref, r.commission_type, r.transaction_type, to_json([r.value])
              FROM policy_versions, unnest(commission_rates) AS x(r)
    UNION ALL SELECT 'fee', policy_ref, f.code, NULL, json_array(f.description, f.amount, f.annual_amount)
              FROM policy_versions, unnest(fees) AS x(f)
)
SELECT check_name, policy_ref, key_1, key_2, count(*) AS copies, count(DISTINCT content) AS variants
FROM items
GROUP BY ALL
HAVING count(*) > 1
