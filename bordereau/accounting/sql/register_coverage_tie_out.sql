WITH amounts AS (
    SELECT left(policy_number, 2) AS policy_state, date_trunc('month', txn_date)::DATE AS booking_month,
           date_trunc('month', greatest(txn_date::DATE, txn_effective_date))::DATE AS report_month,
           coalesce(if(len(fees) > 0, effective_premium, 0), 0) AS header,
           (SELECT coalesce(sum(c.effective_premium), 0) FROM vehicle_coverages c
            WHERE c.policy_ref = v.policy_ref
              AND name IN (SELECT code FROM code_lists WHERE code_type = 'RATE_GROUP')) AS lines
    FROM policy_versions v
    WHERE txn_status = 'Committed' AND product = 'Personal Auto'
      AND txn_date IS NOT NULL AND txn_effective_date IS NOT NULL
)
SELECT period_start, policy_state,
       sum(if(booking_month = period_start, header, 0))::DECIMAL(18,2) AS register_written,
       sum(if(report_month = period_start, lines, 0))::DECIMAL(18,2) AS coverage_written,
       sum(if(booking_month = period_start, header - lines, 0))::DECIMAL(18,2) AS amount_difference,
       (sum(if(booking_month = period_start, lines, 0)) - coverage_written)::DECIMAL(18,2) AS timing_difference
FROM amounts, unnest(list_distinct([booking_month, report_month])) AS m(period_start)
GROUP BY period_start, policy_state
