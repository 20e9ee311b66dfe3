WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL)
SELECT landing_id, policy_ref, 'ExtraEmails' AS child, n::INT AS element_id, e->>'$' AS value
FROM docs, unnest(doc->'$.ExtraEmails[*]') WITH ORDINALITY AS x(e, n)
UNION ALL
SELECT landing_id, policy_ref, 'UnderWriter_Products', coalesce(n, 0)::INT, e->>'$'
FROM docs LEFT JOIN unnest(doc->'$.UnderWriter.Products[*]') WITH ORDINALITY AS x(e, n) ON true
WHERE len(json_keys(doc, '$.UnderWriter')) > 0
