WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
arrays AS (
    SELECT landing_id, policy_ref, path, doc->('$.' || path) AS elements
    FROM docs, unnest(['AgentCommission', 'Underwriting', 'Risks.Properties']) AS p(path)
)
SELECT landing_id, '$' AS path, 0 AS position, NULL::VARCHAR AS policy_ref,
       CASE WHEN body IS NULL OR trim(body, ' ') = '' THEN 'empty_body'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object' ELSE 'missing_id' END AS reason
FROM parsed
WHERE (doc->>'$.id') IS NULL
UNION ALL
SELECT landing_id, path, n::INT, policy_ref,
       CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
            WHEN path = 'Risks.Properties' AND (e->>'$.UnitId') IS NULL THEN 'missing_unit_id' END AS reason
FROM arrays, unnest(elements->'$[*]') WITH ORDINALITY AS x(e, n)
WHERE reason IS NOT NULL
