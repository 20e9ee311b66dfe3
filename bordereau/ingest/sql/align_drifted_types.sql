WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
texts AS (
    SELECT *, doc->>'$.PolicyRiskAttributes.EndorsementCount' AS endorsements,
           TRY_CAST(doc->>'$.PolicyRiskAttributes.CurrentPolicyBalance' AS DOUBLE) AS balance,
           doc->>'$.PolicyRiskAttributes.IsNonRenewal' AS flag,
           doc->>'$.PolicyRiskAttributes.OriginalInceptionDate' AS inception,
           regexp_extract(doc->>'$.Audit.LastUpdatedOn',
                          '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([-+])(\d\d):?(\d\d))?$',
                          ['clock', 'sign', 'hours', 'minutes']) AS updated
    FROM docs
)
SELECT landing_id, policy_ref,
       CASE WHEN regexp_full_match(endorsements, '-?\d+(\.0)?') THEN TRY_CAST(endorsements AS BIGINT) END
           AS endorsement_count,
       CASE WHEN isfinite(balance) THEN balance END AS current_balance,
       CASE WHEN flag IN ('true', 'True', '1') THEN true WHEN flag IN ('false', 'False', '0') THEN false END
           AS is_non_renewal,
       CASE WHEN regexp_full_match(inception, '\d{4}-\d\d-\d\d') THEN TRY_CAST(inception AS DATE) END AS inception_date,
       TRY_CAST(updated.clock AS TIMESTAMP)
           - to_hours(coalesce(TRY_CAST(updated.sign || updated.hours AS INT), 0))
           - to_minutes(coalesce(TRY_CAST(updated.sign || updated.minutes AS INT), 0)) AS last_updated_on,
       coalesce(doc->>'$.TransactionFeesAndTaxes[0].ProductFeesAndTaxes.Status', '') AS fee_status
FROM texts
