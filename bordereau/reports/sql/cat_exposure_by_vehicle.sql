WITH candidates AS (
    SELECT policy_number, policy_ref, policy_status, txn_type, txn_effective_date, agent_code, bind_date, unit_id,
           description, premium, model_year, symbol_coll, symbol_otc, u.street, u.county, u.city, u.postal_code,
           TRY_CAST(regexp_extract(if(coll_deductible = 'NoCov', '0', coll_deductible), '^[0-9]+$') AS DECIMAL(18,2))
               AS coll,
           TRY_CAST(regexp_extract(otc_deductible, '^[0-9]+$') AS DECIMAL(18,2)) AS otc
    FROM policy_versions JOIN vehicles u USING (policy_ref) JOIN vehicle_coverages USING (policy_ref, unit_id)
    WHERE length(rtrim(policy_number, ' ')) >= 13 AND txn_effective_date <= DATE '2025-07-15'
      AND (txn_status = 'Committed' OR txn_status = 'Voided' AND txn_type IN ('Cancellation', 'Reinstate'))
      AND status = 'Valid' AND is_deleted = '0' AND otc_deductible <> 'NoCov' AND description IN ('COMP', 'COLL')
),
active AS (
    SELECT policy_number FROM policy_current
    WHERE is_non_owner <> '1' AND policy_status IS NOT NULL
      AND policy_status NOT IN (SELECT code FROM code_lists WHERE code_type = 'INACTIVE_STATUS')
    EXCEPT
    SELECT policy_number FROM policy_current WHERE policy_status = 'Policy Cancelled'
),
kept AS (
    FROM candidates
    WHERE premium <> 0 AND policy_number IN (FROM active)
    QUALIFY rank() OVER (PARTITION BY policy_number ORDER BY txn_effective_date DESC, policy_ref DESC) = 1
)
SELECT policy_number, policy_ref, unit_id, model_year, county, city, postal_code, agent_code,
       if(count(DISTINCT description) = 2, 'COMP+COLL', min(description)) AS description,
       list_sum([p.premium FOR p IN list(DISTINCT {'line': description, 'premium': premium})])::DECIMAL(18,2)
           AS premium,
       max(coll) AS coll_deductible, max(otc) AS otc_deductible
FROM kept
GROUP BY policy_number, policy_ref, unit_id, model_year, county, city, postal_code, agent_code
