WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM submission_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
batches AS (
    SELECT policy_ref, landed_at >= DATE '2025-01-01' AS is_new,
           nullif(nullif(doc->>'$.status', 'NaN'), 'nan') AS status,
           TRY_CAST(doc->>'$.page_count' AS INT) AS page_count,
           nullif(nullif(doc->>'$.reviewer.name', 'NaN'), 'nan') AS reviewer_name,
           nullif(nullif(doc->>'$.reviewer.team', 'NaN'), 'nan') AS reviewer_team,
           nullif(nullif(doc->>'$.engine_version', 'NaN'), 'nan') AS engine_version
    FROM docs
    QUALIFY row_number() OVER (PARTITION BY policy_ref, is_new ORDER BY landing_id DESC) = 1
)
SELECT policy_ref,
       CASE WHEN s.is_new IS NULL THEN 'new' WHEN n.is_new IS NULL THEN 'stored' ELSE 'both' END AS origin,
       coalesce(n.status, s.status) AS status, coalesce(n.page_count, s.page_count) AS page_count,
       coalesce(n.reviewer_name, s.reviewer_name) AS reviewer_name,
       coalesce(n.reviewer_team, s.reviewer_team) AS reviewer_team,
       coalesce(n.engine_version, s.engine_version) AS engine_version
FROM (FROM batches WHERE NOT is_new) s FULL JOIN (FROM batches WHERE is_new) n USING (policy_ref)
