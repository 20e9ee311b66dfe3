WITH active AS (
    SELECT policy_number FROM policy_current
    WHERE policy_status IS NOT NULL
      AND policy_status NOT IN (SELECT code FROM code_lists WHERE code_type = 'INACTIVE_STATUS')
    EXCEPT
    SELECT policy_number FROM policy_current WHERE policy_status = 'Policy Cancelled'
)
SELECT policy_number, policy_ref,
       CASE WHEN regexp_matches(policy_number, '[0-9]') THEN regexp_extract(policy_number, '^[^0-9]*') END AS prefix,
       nullif(regexp_replace(policy_number, '^[^0-9]*', ''), '') AS serial,
       policy_status, effective_date, expiration_date, txn_type, annual_premium, first_name, last_name,
       CASE WHEN regexp_matches(street, '^[0-9]') THEN split_part(street, ' ', 1) END AS building_number,
       CASE WHEN regexp_full_match(street, ' *[0-9]+ *') THEN NULL
            ELSE regexp_replace(street, '^[0-9][^ ]* +', '') END AS street_name,
       city, state, postal_code, agency_code, agency_name, agent_code, agent_location
FROM policy_current
WHERE length(rtrim(policy_number, ' ')) >= 12 AND effective_date <= DATE '2025-07-15' AND policy_number IN (FROM active)
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY effective_date DESC, policy_ref DESC) = 1
