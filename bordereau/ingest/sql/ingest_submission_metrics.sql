WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM submission_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
stored AS (
    SELECT policy_ref, arg_max(doc, landing_id) AS doc,
           max(len(doc->'$.total_green_fields_detailed[*]')) AS green_rows,
           max(len(doc->'$.total_yellow_fields_detailed[*]')) AS yellow_rows,
           max(len(doc->'$.total_modified_green_fields_detailed[*]')) AS modified_green_rows,
           max(len(doc->'$.total_modified_yellow_fields_detailed[*]')) AS modified_yellow_rows,
           max(len(doc->'$.manual_added_fields[*]')) AS manual_rows
    FROM docs
    GROUP BY policy_ref
)
SELECT policy_ref,
       nullif(nullif(doc->>'$.document_type', 'NaN'), 'nan') AS document_type,
       nullif(nullif(doc->>'$.status', 'NaN'), 'nan') AS status,
       TRY_CAST(doc->>'$.page_count' AS INT) AS page_count,
       CASE WHEN isfinite(TRY_CAST(doc->>'$.processing_seconds' AS DOUBLE))
            THEN TRY_CAST(doc->>'$.processing_seconds' AS DOUBLE) END AS processing_seconds,
       nullif(nullif(doc->>'$.reviewer.team', 'NaN'), 'nan') AS reviewer_team,
       nullif(nullif(doc->>'$.engine_version', 'NaN'), 'nan') AS engine_version,
       green_rows, yellow_rows, modified_green_rows, modified_yellow_rows, manual_rows
FROM stored
