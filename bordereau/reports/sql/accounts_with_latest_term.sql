SELECT a.*, t.effective_date AS term_effective_date, t.account_number AS term_account_number,
       t.number_io AS term_number_io, t.pay_plan AS term_pay_plan
FROM billing_accounts a
LEFT JOIN LATERAL (FROM billing_terms WHERE policy_num = a.policy_num ORDER BY effective_date DESC LIMIT 1) t ON true
