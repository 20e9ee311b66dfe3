WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
installments AS (
    SELECT container, policy_ref, plan_no, max(len(plan->'$.Installments[*]')) AS n
    FROM docs, unnest(doc->'$.Payplan[*]') WITH ORDINALITY AS p(plan, plan_no)
    GROUP BY ALL
),
units AS (SELECT DISTINCT container, policy_ref, unnest(doc->>'$.Risks.Properties[*].UnitId') AS unit FROM docs),
policies AS (
    SELECT container, policy_ref, arg_max(doc, landing_id) AS doc,
           arg_max(doc->'$.TotalPremium', landing_id) FILTER (len(json_keys(doc, '$.TotalPremium')) > 0) AS premium,
           max(len(doc->'$.FeesAndTaxes[*]')) AS fee_rows, max(len(doc->'$.PolicyStatusHistory[*]')) AS status_rows
    FROM docs
    GROUP BY container, policy_ref
)
SELECT container, policy_ref, doc->>'$.PolicyNumber' AS policy_number, doc->>'$.PolicyStatus' AS policy_status,
       try_strptime(left(doc->>'$.EffectiveDate', 10), '%Y-%m-%d')::DATE AS effective_date,
       TRY_CAST(premium->>'$.AnnualPremium' AS DECIMAL(18,2)) AS annual_premium, fee_rows, status_rows,
       (SELECT coalesce(sum(n), 0) FROM installments i
        WHERE i.container = p.container AND i.policy_ref = p.policy_ref)::BIGINT AS installment_rows,
       (SELECT count(unit) FROM units u
        WHERE u.container = p.container AND u.policy_ref = p.policy_ref) AS property_rows
FROM policies p
