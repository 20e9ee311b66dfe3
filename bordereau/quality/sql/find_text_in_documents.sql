WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL)
SELECT landing_id, replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path, policy_ref,
       count(*) AS hits
FROM docs, json_tree(doc) AS node
WHERE node.type = 'VARCHAR' AND contains(node.value->>'$', 'FASTFEE')
GROUP BY 1, 2, 3
