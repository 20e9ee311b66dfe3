SELECT policy_num, effective_date, endorsement_date, premium,
       row_number() OVER (same ORDER BY time_stamp NULLS LAST)::INT AS copy_no, count(*) OVER same AS copies,
       time_stamp, min(time_stamp) OVER same AS first_time_stamp
FROM billing_transactions
WINDOW same AS (PARTITION BY policy_num, effective_date, endorsement_date, premium)
QUALIFY copy_no > 1
