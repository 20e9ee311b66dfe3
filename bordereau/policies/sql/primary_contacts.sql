SELECT policy_ref, policy_number,
       string_agg(DISTINCT c.value, ', ' ORDER BY c.value) FILTER (c.type = 'PhNo' AND c.sub_type = 'Primary')
           AS phones,
       string_agg(DISTINCT c.value, ', ' ORDER BY c.value) FILTER (c.type = 'Email' AND c.sub_type = 'Primary')
           AS emails
FROM policy_current LEFT JOIN unnest(communications) AS x(c) ON true
GROUP BY policy_ref, policy_number
