WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM submission_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
standing AS (SELECT policy_ref, arg_max(doc, landing_id) AS doc FROM docs GROUP BY policy_ref),
mentions AS (
    SELECT policy_ref, 'g' AS kind, unnest(doc->>'$.total_green_fields_detailed[*].field') AS field FROM standing
    UNION SELECT policy_ref, 'y', unnest(doc->>'$.total_yellow_fields_detailed[*].field') FROM standing
    UNION SELECT policy_ref, 'mg', unnest(doc->>'$.total_modified_green_fields_detailed[*].field') FROM standing
    UNION SELECT policy_ref, 'my', unnest(doc->>'$.total_modified_yellow_fields_detailed[*].field') FROM standing
    UNION SELECT policy_ref, 'hand', unnest(doc->>'$.manual_added_fields[*]') FROM standing
)
SELECT field, count(*) FILTER (kind = 'g') AS green, count(*) FILTER (kind = 'y') AS yellow,
       count(*) FILTER (kind = 'mg') AS modified_green, count(*) FILTER (kind = 'my') AS modified_yellow,
       count(*) FILTER (kind = 'hand') AS manual,
       modified_green / nullif(green, 0) AS green_error_rate, modified_yellow / nullif(yellow, 0) AS yellow_error_rate
FROM mentions
WHERE field IS NOT NULL
GROUP BY field
