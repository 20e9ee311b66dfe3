WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
insured AS (SELECT landing_id, policy_ref, doc->'$.InsuredAccount' AS a FROM docs)
SELECT landing_id, policy_ref, a->>'$.FirstName' AS firstname, a->>'$.MiddleName' AS middlename,
       a->>'$.LastName' AS lastname, a->>'$.Suffix' AS suffix, a->>'$.DisplayName' AS displayname,
       a->>'$.Address.Street' AS address_street, a->>'$.Address.PoBox' AS address_pobox,
       a->>'$.Address.City' AS address_city, a->>'$.Address.County' AS address_county,
       a->>'$.Address.State' AS address_state, a->>'$.Address.Postalcode' AS address_postalcode,
       TRY_CAST(regexp_extract(a->>'$.CreditScore.Score', '^(-?\d+)(\.0)?$', 1) AS INT) AS creditscore_score,
       a->>'$.BusinessInfo.BusinessName' AS businessinfo_businessname,
       TRY_CAST(regexp_extract(a->>'$.BusinessInfo.YearsInBusiness', '^(-?\d+)(\.0)?$', 1) AS INT)
           AS businessinfo_yearsinbusiness
FROM insured
WHERE len(json_keys(a)) > 0
