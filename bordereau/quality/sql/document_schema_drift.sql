WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL)
SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
       CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT landing_id) AS deliveries,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM docs, json_tree(doc) AS node
WHERE node.fullkey <> '$'
GROUP BY 1, 2
