SELECT CASE WHEN txn_date IS NOT NULL AND txn_effective_date IS NOT NULL
            THEN date_trunc('month', greatest(txn_date::DATE, txn_effective_date))::DATE END AS period_start,
       left(policy_number, 2) AS policy_state,
       CASE name WHEN 'UMBI' THEN 'UMB' WHEN 'UMPD' THEN 'UMP' ELSE name END AS coverage,
       CASE WHEN v.policy_ref IS NULL THEN 'no_version'
            WHEN txn_status IS DISTINCT FROM 'Committed' THEN 'not_committed'
            WHEN txn_date IS NULL OR txn_effective_date IS NULL THEN 'undated'
            ELSE 'booked' END AS disposition,
       count(*) AS lines, coalesce(sum(c.effective_premium), 0)::DECIMAL(18,2) AS premium
FROM vehicle_coverages c LEFT JOIN policy_versions v ON v.policy_ref = c.policy_ref
GROUP BY ALL
