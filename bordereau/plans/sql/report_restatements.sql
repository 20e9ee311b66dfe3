WITH rates AS (
    SELECT DISTINCT policy_ref, r.commission_type, r.value
    FROM policy_versions, unnest(commission_rates) AS x(r)
    WHERE r.value > 0 AND r.transaction_type = 'NEW'
),
written AS (
    SELECT date_trunc('month', greatest(txn_date::DATE, txn_effective_date))::DATE AS period_start,
           left(policy_number, 2) AS policy_state,
           CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage,
           coalesce(c.effective_premium, 0) AS premium, last_updated_on::DATE <= DATE '2025-06-10' AS was_known
    FROM policy_versions v
    JOIN vehicle_coverages c USING (policy_ref)
    JOIN code_lists g ON g.code_type = 'RATE_GROUP' AND g.code = c.name
    LEFT JOIN rates r ON r.policy_ref = v.policy_ref AND r.commission_type = g.maps_to
    WHERE txn_status = 'Committed' AND txn_date IS NOT NULL AND txn_effective_date IS NOT NULL
      AND last_updated_on::DATE <= DATE '2025-07-15'
)
SELECT period_start, policy_state, coverage,
       sum(if(was_known, premium, 0))::DECIMAL(18,2) AS reported, sum(premium)::DECIMAL(18,2) AS restated,
       sum(if(was_known, 0, premium))::DECIMAL(18,2) AS adjustment,
       CASE WHEN NOT bool_or(was_known) THEN 'new' WHEN adjustment = 0 THEN 'unchanged' ELSE 'restated' END
           AS change_kind
FROM written
WHERE period_start < DATE '2025-06-01'
GROUP BY period_start, policy_state, coverage
