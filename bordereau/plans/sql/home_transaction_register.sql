WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL AND container = 'versions'),
sections AS (
    SELECT policy_ref, arg_max(doc, landing_id) AS doc,
           arg_max(doc->'$.Transaction', landing_id) FILTER (len(json_keys(doc, '$.Transaction')) > 0) AS txn,
           arg_max(doc->'$.TransactionTotalPremium', landing_id)
               FILTER (len(json_keys(doc, '$.TransactionTotalPremium')) > 0) AS premium
    FROM docs
    GROUP BY policy_ref
),
last_fees AS (
    SELECT policy_ref, arg_max(fee, landing_id) AS fee
    FROM docs, unnest(doc->'$.FeesAndTaxes[*]') WITH ORDINALITY AS f(fee, place)
    WHERE json_type(fee) = 'OBJECT'
    GROUP BY policy_ref, place
),
fees AS (
    SELECT policy_ref, sum(TRY_CAST(fee->>'$.AnnualAmount' AS DECIMAL(18,2))) AS for_term,
           sum(TRY_CAST(fee->>'$.Amount' AS DECIMAL(18,2))) AS charged
    FROM last_fees
    GROUP BY policy_ref
),
entries AS (
    SELECT *, doc->>'$.PolicyStatus' AS standing, txn->>'$.Type' AS kind, txn->>'$.Status' AS status,
           date_trunc('month', try_strptime(left(txn->>'$.Date', 10), '%Y-%m-%d'))::DATE AS startdate,
           (startdate + INTERVAL 1 MONTH)::DATE AS enddate,
           try_strptime(left(txn->>'$.EffectiveDate', 10), '%Y-%m-%d')::DATE AS effective,
           status = 'Committed' AS counts, counts AND kind IS DISTINCT FROM 'Endorsement' AS charges,
           if(kind = 'Cancellation', -1, 1) AS direction
    FROM sections JOIN fees USING (policy_ref)
    WHERE premium IS NOT NULL
)
SELECT policy_ref, startdate, enddate, doc->>'$.PolicyNumber' AS policy_number, effective AS transaction_eff_date,
       CASE WHEN NOT counts THEN replace(standing, ' - Added', '')
            WHEN kind IN ('NEW', 'Policy') THEN 'New Business'
            WHEN kind = 'Cancellation' THEN kind || ' - ' || (txn->>'$.PremiumType')
            ELSE kind END AS transaction_type,
       CASE effective < enddate WHEN true THEN 'Current' WHEN false THEN 'Future' END AS effective_type,
       if(counts, direction * TRY_CAST(premium->>'$.AnnualPremium' AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS inforce_prem,
       if(counts, TRY_CAST(premium->>'$.EffectivePremium' AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS written_prem,
       if(charges, direction * for_term, 0)::DECIMAL(18,2) AS inforce_fees,
       if(charges, charged, 0)::DECIMAL(18,2) AS written_fees
FROM entries
WHERE startdate BETWEEN DATE '2024-08-01' AND DATE '2025-07-01'
  AND (counts OR status = 'Voided' AND (standing = 'Non-Renewal - Added' OR kind || '/' || standing IN
      ('Cancellation/Pending Cancellation', 'Renewal/Renewal-Offered', 'Reinstate/Rescind')))
