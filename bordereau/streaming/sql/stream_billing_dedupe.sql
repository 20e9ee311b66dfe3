SELECT DISTINCT policy_num, effective_date, endorsement, status_reason, premium, time_stamp,
       description AS transaction_type
FROM billing_transactions LEFT JOIN code_lists ON code_type = 'STATUS_REASON' AND code = status_reason::VARCHAR
