WITH dated AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS period_start,
           if(period_start IN (DATE '2025-06-01', DATE '2025-07-01'), DATE '2025-07-15', DATE '2025-06-10') AS run_date
    FROM policy_versions
    WHERE txn_status = 'Committed' AND txn_date IS NOT NULL
)
SELECT period_start, agency_code, product, count(*) AS transactions,
       coalesce(sum(effective_premium), 0)::DECIMAL(18,2) AS written_premium, run_date
FROM dated
WHERE last_updated_on::DATE <= run_date
GROUP BY ALL
