WITH used AS (
    SELECT 'policy' AS source, '40' AS company, 'PA' AS lob, name AS raw_code,
           CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage, NULL AS fee_desc
    FROM vehicle_coverages
    UNION ALL
    SELECT 'fee', '40', 'PA', f.code, if(f.code = 'TRAVELCLUB', 'ADD', f.code), f.description
    FROM policy_versions, unnest(fees) AS x(f)
    UNION ALL
    SELECT 'claim', company, if(lob = 'PPA', 'PA', lob), cov_code, if(maps_to = 'LIA', cov_code, maps_to), NULL
    FROM claim_ledger LEFT JOIN code_lists ON code_type = 'COVERAGE' AND code = cov_code
)
SELECT source, company, lob, raw_code, coverage, co.description AS company_name,
       lob || ' - ' || li.description AS policy_type,
       min(coalesce(gr.description, cv.description, fee_desc)) AS coverage_desc, count(*) AS source_rows
FROM used u
LEFT JOIN code_lists co ON co.code_type = 'COMPANY' AND co.code = u.company
LEFT JOIN code_lists li ON li.code_type = 'LOB' AND li.code = if(lob = 'PA', 'PPA', lob)
LEFT JOIN code_lists gr ON gr.code_type = 'GROUP_COVERAGE' AND gr.code = coverage
LEFT JOIN code_lists cv ON cv.code_type = 'COVERAGE' AND cv.code = coverage
GROUP BY ALL
