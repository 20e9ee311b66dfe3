SELECT feed, date_trunc('month', landed_at)::DATE AS load_month, count(*) AS deliveries, max(landed_at) AS last_run_utc,
       timezone('America/New_York', timezone('UTC', max(landed_at))) AS last_run_new_york,
       timezone('Asia/Kolkata', timezone('UTC', max(landed_at))) AS last_run_kolkata
FROM (SELECT container AS feed, landed_at FROM policy_documents
      UNION ALL SELECT 'submissions', landed_at FROM submission_documents)
GROUP BY ALL
