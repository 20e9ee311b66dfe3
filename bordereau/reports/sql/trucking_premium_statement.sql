WITH standing AS (
    SELECT *, nullif(expiration_date - effective_date, 0) AS term,
           CASE WHEN expiration_date IS NOT NULL THEN least(expiration_date, DATE '2025-07-15') END AS earned_until
    FROM policy_versions
    WHERE product = 'Trucking' AND policy_number IS NOT NULL AND trim(txn_status, ' ') = 'Committed'
      AND txn_effective_date < DATE '2025-07-15'
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY txn_number DESC NULLS LAST, policy_ref DESC) = 1
),
parts AS (
    SELECT policy_ref, part, term, earned_until - effective_date AS days,
           (100 * CASE WHEN part = 'TOTAL' THEN annual_premium
                       WHEN len(premium_factors) > 0 THEN (
                           SELECT coalesce(sum(f.annual_premium), 0)
                           FROM unnest(premium_factors) AS x(f), code_lists
                           WHERE code_type = 'TRUCK_GROUP' AND code = f.name AND maps_to = part) END)::BIGINT AS cents
    FROM standing, unnest(['TOTAL', 'AL', 'PD', 'PIP', 'GL', 'IM']) AS g(part)
),
split AS (
    SELECT policy_ref,
           map(list(part), list([cents / 100, round(cents * days / term) / 100,
                                 round(cents * (term - days) / term) / 100]::DECIMAL(18,2)[])) AS m
    FROM parts
    GROUP BY policy_ref
)
SELECT policy_number, policy_ref, concat(year(effective_date), ' - ', year(expiration_date)) AS term_group,
       (earned_until - effective_date)::INT AS earned_days,
       m['TOTAL'][1] AS written_total, m['TOTAL'][2] AS earned_total, m['TOTAL'][3] AS unearned_total,
       m['AL'][1] AS written_al, m['AL'][2] AS earned_al, m['AL'][3] AS unearned_al,
       m['PD'][1] AS written_pd, m['PD'][2] AS earned_pd, m['PD'][3] AS unearned_pd,
       m['PIP'][1] AS written_pip, m['PIP'][2] AS earned_pip, m['PIP'][3] AS unearned_pip,
       m['GL'][1] AS written_gl, m['GL'][2] AS earned_gl, m['GL'][3] AS unearned_gl,
       m['IM'][1] AS written_im, m['IM'][2] AS earned_im, m['IM'][3] AS unearned_im,
       if(txn_type = 'Renewal', renewal_rate, new_business_rate) AS commission_rate,
       round(nullif(annual_premium::DECIMAL(30,2) * commission_rate * 0.01, 0), 2)::DECIMAL(18,2) AS commission,
       format(if(earned_total < 0, '(${:,.2f})', '${:,.2f}'), abs(earned_total)) AS earned_text
FROM standing JOIN split USING (policy_ref)
