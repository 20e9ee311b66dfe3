WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL)
SELECT landing_id, policy_ref, coalesce(plan_no, 1)::INT AS payplan_id, installment_no::INT AS installment_id,
       plan->>'$.PPDescription' AS description,
       CASE WHEN (plan->>'$.IsSelected') IN ('true', 'True', '1') THEN true
            WHEN (plan->>'$.IsSelected') IN ('false', 'False', '0') THEN false END AS is_selected,
       TRY_CAST(plan->>'$.DownPaymentAmount' AS DECIMAL(18,2)) AS down_payment,
       try_strptime(left(installment->>'$.Date', 10), '%Y-%m-%d')::DATE AS due_date,
       TRY_CAST(installment->>'$.DownPay' AS DECIMAL(18,2)) AS amount
FROM docs
LEFT JOIN unnest(doc->'$.Payplan[*]') WITH ORDINALITY AS p(plan, plan_no) ON true
LEFT JOIN unnest(plan->'$.Installments[*]') WITH ORDINALITY AS i(installment, installment_no) ON true
