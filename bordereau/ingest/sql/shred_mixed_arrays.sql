WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
arrays AS (
    SELECT landing_id, policy_ref, parent, child, doc->('$.' || parent || '.' || child) AS elements
    FROM docs, unnest(['Agency', 'Agent']) AS p(parent), unnest(['Communications', 'Reference', 'Products']) AS c(child)
)
SELECT landing_id, policy_ref, parent, child, n::INT AS element_id,
       coalesce(json_type(e) = 'OBJECT', false) AS is_object, e->>'$.Type' AS type,
       CASE WHEN is_object THEN e->>'$.Value' ELSE e->>'$' END AS value
FROM arrays, unnest(elements->'$[*]') WITH ORDINALITY AS x(e, n)
