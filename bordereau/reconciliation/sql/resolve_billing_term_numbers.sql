WITH looked_up AS (
    SELECT b.*, nullif(t.number_io, '') AS entered, t.policy_num AS of_term,
           (SELECT min(policy_number) FROM policy_versions v
            WHERE regexp_replace(v.policy_number, '-[0-9]+$', '') = b.policy_num
              AND v.effective_date = b.effective_date) AS of_version
    FROM billing_transactions b
    LEFT JOIN billing_terms t ON t.policy_num = b.policy_num AND t.effective_date = b.effective_date
)
SELECT policy_num, effective_date, endorsement, endorsement_date, premium,
       coalesce(entered, of_version, of_term) AS policy_number,
       CASE WHEN entered IS NOT NULL THEN 'override' WHEN of_version IS NOT NULL THEN 'version'
            WHEN of_term IS NOT NULL THEN 'term' ELSE 'unresolved' END AS resolved_by,
       description AS transaction_type,
       list_sum([0, fee1, fee2, fee3, fee4, fee5, fee6, fee7, fee8, fee9, fee10, tax1, tax2, tax3, tax4, tax5, tax6])
           ::DECIMAL(18,2) AS fees_and_taxes
FROM looked_up LEFT JOIN code_lists ON code_type = 'STATUS_REASON' AND code = status_reason::VARCHAR
