WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
properties AS (
    SELECT container, doc->>'$.id' AS policy_ref, p->>'$.UnitId' AS property_id, p->'$.PropertyRiskAttributes' AS risk,
           if(landed_at < DATE '2025-01-01', 1, 2) AS last_load
    FROM parsed, unnest(doc->'$.Risks.Properties[*]') WITH ORDINALITY AS x(p, n)
    WHERE policy_ref IS NOT NULL AND property_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY container, policy_ref, property_id
                               ORDER BY last_load DESC, landing_id DESC, n DESC) = 1
)
SELECT container, policy_ref, property_id,
       TRY_CAST(regexp_extract(risk->>'$.YearBuilt', '^(-?\d+)(\.0)?$', 1) AS INT) AS year_built,
       TRY_CAST(risk->>'$.TIV' AS DECIMAL(18,2)) AS tiv, risk->>'$.RoofType' AS roof_type,
       [miles FOR miles IN [TRY_CAST(risk->>'$.DistanceToCoast' AS DOUBLE)] IF isfinite(miles)][1] AS distance_to_coast,
       TRY_CAST(regexp_extract(risk->>'$.ProtectionClass.Protected', '^(-?\d+)(\.0)?$', 1) AS INT) AS protection_class,
       last_load
FROM properties
