SELECT timezone('America/New_York', timezone('UTC', txn_date))::DATE AS booking_day, client,
       CASE WHEN txn_type IN ('Policy', 'NEW') THEN 'New Business' WHEN txn_type = 'Reinstate' THEN 'Reinstatement'
            ELSE txn_type END AS transaction_type,
       count(*) AS transactions, coalesce(sum(effective_premium), 0)::DECIMAL(18,2) AS written_premium
FROM policy_versions
WHERE txn_status = 'Committed' AND txn_date IS NOT NULL
GROUP BY ALL
