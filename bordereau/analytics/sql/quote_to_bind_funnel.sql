WITH quotes AS (
    SELECT policy_ref, product, min(h.changed_date) AS started,
           min(h.changed_date) FILTER (h.new_status = 'Submission') AS submitted_at,
           min(h.changed_date) FILTER (h.new_status = 'Quote Offered') AS offered_at,
           min(h.changed_date) FILTER (h.new_status = 'Policy In Force') AS bound_at,
           min(h.changed_date) FILTER (h.new_status = 'Submission Declined') AS declined_at
    FROM policy_versions, unnest(status_history) AS x(h)
    WHERE txn_type IN ('NEW', 'Policy') AND h.changed_date IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', started)::DATE AS start_month, product, count(*) AS quotes,
       count(submitted_at) AS submitted, count(offered_at) AS offered, count(bound_at) AS bound,
       count(declined_at) AS declined, count(bound_at) / count(*) AS bind_rate,
       median((epoch_us(bound_at) - epoch_us(started)) / 3.6e9) AS median_hours_to_bind
FROM quotes
GROUP BY ALL
