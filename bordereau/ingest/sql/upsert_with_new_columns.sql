WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM policy_documents),
docs AS (SELECT *, doc->>'$.id' AS policy_ref FROM parsed WHERE (doc->>'$.id') IS NOT NULL),
fees AS (
    SELECT container, policy_ref, n::INT AS fee_id, fee, if(landed_at < DATE '2024-11-01', 1, 2) AS load_no
    FROM docs, unnest(doc->'$.FeesAndTaxes[*]') WITH ORDINALITY AS x(fee, n)
    QUALIFY row_number() OVER (PARTITION BY container, policy_ref, n, load_no ORDER BY landing_id DESC) = 1
)
SELECT container, policy_ref, fee_id, if(b.load_no = 2, b.fee, a.fee)->>'$.Code' AS code,
       TRY_CAST(if(b.load_no = 2, b.fee, a.fee)->>'$.Amount' AS DECIMAL(18,2)) AS amount,
       TRY_CAST(a.fee->>'$.IsOverride' AS BOOLEAN) AS is_override,
       TRY_CAST(b.fee->>'$.IsProRated' AS BOOLEAN) AS is_prorated, coalesce(b.load_no, 1) AS last_load
FROM (FROM fees WHERE load_no = 1) a FULL JOIN (FROM fees WHERE load_no = 2) b USING (container, policy_ref, fee_id)
