WITH RECURSIVE terms AS (
    SELECT policy_number, max(previous_policy_number) AS parent, min(effective_date) AS inception
    FROM policy_versions
    WHERE trim(policy_number, ' ') <> ''
    GROUP BY policy_number
),
descent AS (
    SELECT policy_number, policy_number AS root_number, 0 AS depth, inception AS original_inception
    FROM terms t
    WHERE NOT EXISTS (FROM terms p WHERE p.policy_number = t.parent)
    UNION ALL
    SELECT t.policy_number, root_number, depth + 1, original_inception
    FROM descent d JOIN terms t ON t.parent = d.policy_number
)
SELECT policy_number, root_number, depth, original_inception, root_number IS NULL AS circular
FROM terms LEFT JOIN descent USING (policy_number)
