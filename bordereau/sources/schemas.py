"""Declared schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

BILLING_FEE_COLUMNS = (
    *(f"fee{n}" for n in range(1, 11)),
    *(f"tax{n}" for n in range(1, 7)),
)

_POLICY_SCHEMA = """
    policy_ref string, policy_number string, previous_policy_number string, client string, product string,
    policy_status string, effective_date date, expiration_date date, bind_date date,
    txn_number int, txn_type string, txn_status string, txn_date timestamp_ntz, txn_effective_date date,
    premium_type string, reason string, oos_group int, last_updated_on timestamp_ntz,
    effective_premium decimal(18,2), annual_premium decimal(18,2),
    effective_premium_with_fees decimal(18,2), annual_premium_with_fees decimal(18,2),
    account_number bigint, is_non_owner string,
    agency_code string, agency_name string, agent_code string, agent_location string,
    first_name string, middle_name string, last_name string, display_name string,
    street string, po_box string, county string, city string, postal_code string, state string,
    communications array<struct<type: string, sub_type: string, value: string>>,
    fees array<struct<code: string, description: string, amount: decimal(18,2),
                      annual_amount: decimal(18,2)>>,
    commission_rates array<struct<commission_type: string, transaction_type: string, value: decimal(18,2)>>,
    status_history array<struct<new_status: string, changed_date: timestamp_ntz>>,
    payplan_json string,
    premium_factors array<struct<name: string, annual_premium: decimal(18,2)>>,
    billing_plans array<string>,
    providers array<struct<name: string, other_name: string>>,
    addresses array<struct<segment_id: string, description: string, city: string, city_code: string>>,
    new_business_rate decimal(18,2), renewal_rate decimal(18,2)
"""

SCHEMAS = {
    "policy_documents": "landing_id bigint, landed_at timestamp_ntz, container string, body string",
    "submission_documents": "landing_id bigint, landed_at timestamp_ntz, body string",
    "policy_versions": _POLICY_SCHEMA,
    "policy_current": _POLICY_SCHEMA,
    "vehicles": """
        policy_ref string, unit_id string, status string, is_newly_added string, is_deleted string,
        is_non_owner string, model_year int, coll_deductible string, otc_deductible string,
        symbol_coll string, symbol_otc string, street string, county string, city string, postal_code string
    """,
    "vehicle_coverages": """
        policy_ref string, unit_id string, name string, description string,
        premium decimal(18,2), effective_premium decimal(18,2), annual_premium decimal(18,2)
    """,
    "billing_accounts": """
        account_number bigint, policy_num string, policy_condition int, billing_status int, branch int,
        balance decimal(18,2)
    """,
    "billing_terms": """
        policy_num string, effective_date date, account_number bigint, number_io string, pay_plan int
    """,
    "billing_transactions": f"""
        policy_num string, account_number bigint, effective_date date, endorsement int,
        endorsement_date date, status int, status_reason int,
        premium decimal(18,2), total_premium_on_term decimal(18,2),
        {", ".join(f"{name} decimal(18,2)" for name in BILLING_FEE_COLUMNS)},
        time_stamp timestamp_ntz, insured_fullname string
    """,
    "billing_entries": """
        entry_id bigint, ledger string, account_number bigint, entry_date date, amount decimal(18,2),
        fee_code int, is_valid int, is_waived int, is_reversed int, batch_type string, updated int,
        sequence_no int, policy_num string, effective_date date, agent_code string, insured_name string,
        paid_premium decimal(18,2), commission_percent decimal(18,2)
    """,
    "claim_ledger": """
        movement_id bigint, claim_number bigint, policy_number string, opr_type string,
        amount decimal(18,2), acc_date date, cov_code string, company string, lob string, state string,
        sup_valid string, rev_trans_flg string, approval_status string
    """,
    "code_lists": "code_type string, code string, description string, maps_to string, is_valid boolean",
}
