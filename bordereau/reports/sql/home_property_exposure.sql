WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL AND container = 'policy'),
in_force AS (
    SELECT policy_ref, doc->>'$.PolicyNumber' AS policy_number
    FROM (SELECT policy_ref, arg_max(doc, landing_id) AS doc FROM docs GROUP BY policy_ref)
    WHERE (doc->>'$.PolicyStatus') IS NOT NULL
      AND (doc->>'$.PolicyStatus') NOT IN (SELECT code FROM code_lists WHERE code_type = 'INACTIVE_STATUS')
      AND try_strptime(left(doc->>'$.EffectiveDate', 10), '%Y-%m-%d') <= DATE '2025-07-15'
      AND try_strptime(left(doc->>'$.ExpirationDate', 10), '%Y-%m-%d') > DATE '2025-07-15'
),
elements AS (
    SELECT policy_ref, p->>'$.UnitId' AS property_id, p, landing_id, place
    FROM docs, unnest(doc->'$.Risks.Properties[*]') WITH ORDINALITY AS x(p, place)
    WHERE property_id IS NOT NULL
),
properties AS (SELECT policy_ref, property_id, arg_max(p, [landing_id, place]) AS p FROM elements GROUP BY ALL),
coverages AS (
    SELECT policy_ref, property_id, c->>'$.Name' AS name,
           TRY_CAST(arg_max(c, [landing_id, place, n])->>'$.Limit' AS DECIMAL(18,2)) AS amount
    FROM elements, unnest(p->'$.Coverages[*]') WITH ORDINALITY AS x(c, n)
    WHERE name IS NOT NULL
    GROUP BY ALL
),
limits AS (
    SELECT policy_ref, property_id, max(amount) FILTER (name = 'CoverageA') AS dwelling_limit,
           sum(amount)::DECIMAL(18,2) AS total_limit
    FROM coverages
    GROUP BY ALL
),
listed AS (
    SELECT policy_ref, property_id, policy_number, p->>'$.Address.State' AS state, p->>'$.Address.County' AS county,
           p->>'$.Address.Postalcode' AS postal_code,
           TRY_CAST(p->>'$.PropertyRiskAttributes.YearBuilt' AS INT) AS year_built,
           p->>'$.PropertyRiskAttributes.ConstructionType' AS construction_type,
           p->>'$.PropertyRiskAttributes.RoofType' AS roof_type,
           TRY_CAST(p->>'$.PropertyRiskAttributes.DistanceToCoast' AS DOUBLE) AS distance_to_coast,
           TRY_CAST(p->>'$.PropertyRiskAttributes.TIV' AS DECIMAL(18,2)) AS tiv,
           TRY_CAST(p->>'$.Premium.AnnualPremium' AS DECIMAL(18,2)) AS annual_premium, dwelling_limit, total_limit
    FROM properties JOIN in_force USING (policy_ref) LEFT JOIN limits USING (policy_ref, property_id)
    WHERE (p->>'$.Status') = 'Valid'
)
SELECT *, (sum(tiv) OVER (PARTITION BY state, postal_code))::DECIMAL(18,2) AS postal_tiv FROM listed
