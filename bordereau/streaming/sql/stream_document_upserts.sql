WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL)
SELECT container, policy_ref, landing_id, doc->>'$.PolicyNumber' AS policy_number,
       doc->>'$.PolicyStatus' AS policy_status, TRY_CAST(doc->>'$.Transaction.Number' AS INT) AS txn_number,
       TRY_CAST(doc->>'$.TotalPremium.AnnualPremium' AS DECIMAL(18,2)) AS annual_premium,
       count(*) OVER (PARTITION BY container, policy_ref) AS deliveries
FROM docs
QUALIFY row_number() OVER (PARTITION BY container, policy_ref ORDER BY landing_id DESC) = 1
