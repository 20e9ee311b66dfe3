WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
standing AS (SELECT arg_max(doc, landing_id) AS doc FROM docs WHERE container = 'versions' GROUP BY policy_ref),
typed AS (
    SELECT doc, try_strptime(left(doc->>'$.Transaction.Date', 10), '%Y-%m-%d') AS booked,
           try_strptime(left(doc->>'$.Transaction.EffectiveDate', 10), '%Y-%m-%d') AS effective,
           coalesce(TRY_CAST(doc->>'$.TransactionTotalPremium.EffectivePremium' AS DECIMAL(18,2)), 0) AS premium,
           list_sum([TRY_CAST(a AS DECIMAL(18,2)) FOR a IN (doc->>'$.FeesAndTaxes[*].Amount')]) AS fees
    FROM standing
)
SELECT date_trunc('month', greatest(booked, effective))::DATE AS period_start,
       left(doc->>'$.PolicyNumber', 2) AS policy_state, doc->>'$.Agency.Code' AS agency_code, count(*) AS transactions,
       sum(if((doc->>'$.Transaction.Type') <> 'Cancellation', premium, 0))::DECIMAL(18,2) AS grosswritten,
       sum(premium)::DECIMAL(18,2) AS netwritten, coalesce(sum(fees), 0)::DECIMAL(18,2) AS fees_and_taxes
FROM typed
WHERE (doc->>'$.Transaction.Status') = 'Committed' AND booked IS NOT NULL AND effective IS NOT NULL
GROUP BY ALL
