WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (
    SELECT container, landing_id, doc, doc->>'$.id' AS policy_ref, landed_at < DATE '2025-06-01' AS is_early
    FROM parsed WHERE (doc->>'$.id') IS NOT NULL
),
stored AS (
    SELECT container, policy_ref, arg_max(doc, landing_id) AS last, last->>'$.PolicyNumber' AS number
    FROM docs WHERE is_early GROUP BY container, policy_ref
),
purged AS (
    SELECT container, policy_ref, true AS was_purged FROM stored
    WHERE number IN (SELECT number FROM stored
                     WHERE container = 'policy' AND (last->>'$.PolicyStatus') = 'Policy Cancelled')
),
places AS (
    SELECT container, policy_ref, is_early, unnest(map_entries(MAP {
        'Policy': [''],
        'TotalPremium': if(len(json_keys(doc, '$.TotalPremium')) > 0, [''], []),
        'FeesAndTaxes': range(len(doc->'$.FeesAndTaxes[*]'))::VARCHAR[],
        'PolicyStatusHistory': range(len(doc->'$.PolicyStatusHistory[*]'))::VARCHAR[],
        'Payplan_Installments': flatten([[n || '.' || i FOR i IN range(len(json_extract(plan, '$.Installments[*]')))]
                                         FOR plan, n IN json_extract(doc, '$.Payplan[*]')]),
        'Risks_Properties': list_distinct(doc->>'$.Risks.Properties[*].UnitId')
    }), max_depth := 2)
    FROM docs
),
stored_rows AS (
    SELECT container, policy_ref, key AS table_name, place, bool_or(is_early) AS early, bool_or(NOT is_early) AS late
    FROM places LEFT JOIN unnest(value) AS p(place) ON true
    GROUP BY ALL
)
SELECT container, table_name, count(place) FILTER (early) AS rows_loaded,
       count(place) FILTER (early AND was_purged) AS rows_purged,
       count(place) FILTER (late OR was_purged IS NULL) AS rows_final,
       count(place) FILTER (late AND was_purged) AS rows_returned
FROM stored_rows LEFT JOIN purged USING (container, policy_ref)
GROUP BY ALL
