WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL)
SELECT landing_id, policy_ref, form->>'$.Code' AS form_code, claim->>'$.Cause' AS claim_cause,
       TRY_CAST(claim->>'$.Amount' AS DECIMAL(18,2)) AS claim_amount, holder->>'$.FirstName' AS holder_first_name,
       TRY_CAST(holder->>'$.Age.Value' AS INT) AS holder_age
FROM docs
LEFT JOIN unnest(doc->'$.Forms[*]') AS f(form) ON true
LEFT JOIN unnest(doc->'$.Claims[*]') AS c(claim) ON true
LEFT JOIN unnest(doc->'$.JointPolicyHolders[*]') AS h(holder) ON true
