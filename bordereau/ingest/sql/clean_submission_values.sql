WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM submission_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
marked AS (
    SELECT date_trunc('month', landed_at)::DATE AS load_month, column_name, doc->>('$.' || column_name) AS value,
           CASE WHEN value IS NULL THEN 'missing'
                WHEN value IN ('NaN', 'nan') OR (doc->('$.' || column_name))::VARCHAR = '[]'
                  OR column_name = 'processing_seconds' AND value IN ('Infinity', '-Infinity') THEN 'cleaned'
                ELSE 'kept' END AS outcome
    FROM docs, unnest(['document_type', 'status', 'page_count', 'processing_seconds', 'reviewer.name',
                       'reviewer.team', 'tags', 'archived_on', 'engine_version']) AS c(column_name)
)
SELECT load_month, column_name, count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'cleaned') AS cleaned, count(*) FILTER (outcome = 'kept') AS kept,
       kept = 0 AS dropped
FROM marked
GROUP BY load_month, column_name
