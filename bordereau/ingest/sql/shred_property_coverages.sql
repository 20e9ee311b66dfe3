WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
properties AS (
    SELECT landing_id, policy_ref, p, p->>'$.UnitId' AS property_id
    FROM docs, unnest(doc->'$.Risks.Properties[*]') WITH ORDINALITY AS x(p, n)
    WHERE property_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY landing_id, property_id ORDER BY n DESC) = 1
)
SELECT landing_id, policy_ref, property_id, c->>'$.Name' AS coverage_name,
       TRY_CAST(c->>'$.Limit' AS DECIMAL(18,2)) AS coverage_limit,
       TRY_CAST(p->>'$.Premium.AnnualPremium' AS DECIMAL(18,2)) AS annual_premium,
       p->>'$.Address.Postalcode' AS postal_code,
       TRY_CAST(p->>'$.PropertyRiskAttributes.TIV' AS DECIMAL(18,2)) AS tiv,
       len(p->'$.PropertyRiskAttributes.DogDetails[*]')::INT AS dogs,
       len(p->'$.PropertyRiskAttributes.GolfCartDetails[*]')::INT AS golf_carts
FROM properties LEFT JOIN unnest(p->'$.Coverages[*]') WITH ORDINALITY AS x(c, n) ON true
WHERE n IS NOT NULL OR json_type(p, '$.Coverages') IS DISTINCT FROM 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY landing_id, property_id, coverage_name ORDER BY n DESC) = 1
