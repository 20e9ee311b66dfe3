"""Finance job test cases, based on a 2025 policy rated at 1.00 per day (2.00 from 11 June) with claims and fees."""

from tests.support import make_code_rows
from tests.worked import A, B, JobTestCase, make_code_list, table

VERSIONS = table(
    "policy_ref txn_number txn_type txn_date txn_effective_date last_updated_on effective_premium annual_premium fees",
    ("new", 1, "NEW", "2024-12-21T03:00", "2025-01-01", "2024-12-21", 365, 365),
    (
        "more",
        2,
        "Endorsement",
        "2025-06-11",
        "2025-06-11",
        "2025-06-11",
        204,
        730,
        [{"code": "POL", "amount": 7}],
    ),
    policy_number=A,
    txn_status="Committed",
    policy_status="Active Policy",
    product="Personal Auto",
    client="ALDER",
    agency_code="A1",
    effective_date="2025-01-01",
    expiration_date="2026-01-01",
    commission_rates=[
        {"commission_type": "LBO", "transaction_type": "NEW", "value": 10}
    ],
)
# A second policy, flat-cancelled in June.
CANCELLATION = VERSIONS[1] | {
    "policy_ref": "off",
    "policy_number": B,
    "txn_type": "Cancellation",
    "premium_type": "Flat",
    "policy_status": "Policy Cancelled",
    "effective_premium": -4,
    "annual_premium": 4,
    "commission_rates": [],
    "fees": [{"code": "POL", "amount": 1, "annual_amount": 2}],
}
FINANCE_TABLES = {
    "policy_versions": [*VERSIONS, CANCELLATION],
    "vehicle_coverages": table(
        "policy_ref effective_premium annual_premium",
        ("new", 365, 365),
        ("more", 204, 730),
        ("off", -4, 4),
        name="UMBI",
    ),
    "claim_ledger": table(
        "movement_id claim_number opr_type amount acc_date",
        (1, 1, "reserve", 300, "2025-06-12"),
        (2, 1, "payment", 120, "2025-06-20"),
        (3, 1, "expense", 10, "2025-06-21"),
        (4, 1, "salvage", 28, "2025-06-22"),
        (5, 2, "payment", 40, "2025-05-05"),
        policy_number=A,
        company="40",
        lob="PPA",
        state="AV",
        cov_code="UMBI",
        sup_valid="1",
        rev_trans_flg="0",
    ),
    "billing_accounts": table(
        "account_number policy_num policy_condition branch", (1, A, 1, 9), (1, B, 2, 4)
    ),
    "billing_entries": table(
        "entry_id ledger fee_code amount entry_date is_waived is_reversed",
        (1, "BILLING_FEE", 5, 15, "2025-06-30", 0),
        (2, "STATEMENT_FEE", 1, 3, "2025-06-01", 1, 0),
        (3, "STATEMENT_FEE", 1, 2, "2025-07-14", 0),
        (4, "STATEMENT_FEE", 3, 1, "2025-07-15", 0, 0),
        account_number=1,
        is_valid=1,
    ),
    "code_lists": [
        *make_code_list("COMPANY", "40", description="House", is_valid=True),
        *make_code_rows("RATE_GROUP", {"UMBI": "LBO"}, "maps_to"),
        *make_code_rows("COVERAGE", {"UMBI": "UMB", "X": "UMBI"}, "maps_to"),
        *make_code_rows(
            "FINANCIAL_TYPE",
            {"reserve": "R", "payment": "P", "expense": "E", "salvage": "S"},
            "maps_to",
        ),
        *make_code_rows("LOB", {"PPA": "Auto"}),
        *make_code_rows("GROUP_COVERAGE", {"UMB": "Uninsured"}),
        *make_code_rows("BRANCH", {"4": "AV"}),
        *make_code_rows("AGENCY", {"A1": "First Agency"}),
    ],
}
LATE_BOOKING_TABLES = FINANCE_TABLES | {
    "policy_versions": [
        VERSIONS[0],
        VERSIONS[1] | {"txn_date": "2025-01-20", "txn_effective_date": "2025-01-20"},
        CANCELLATION | {"txn_date": "2025-05-31", "txn_effective_date": "2025-05-01"},
        CANCELLATION | {"policy_ref": "in June"},
    ]
}
MIXED_CLAIM_TABLES = FINANCE_TABLES | {
    "policy_versions": [
        VERSIONS[0] | {"expiration_date": "2025-06-01"},
        VERSIONS[1],
        CANCELLATION,
    ],
    "claim_ledger": table(
        "claim_number policy_number cov_code acc_date",
        (3, A, "UMBI", "2024-12-31"),
        (4, A, "X", "2025-01-01"),
        (5, A, "UMBI", "2025-06-01"),
        (6, A, "PD", "2025-06-11"),
        (7, B, "UMBI", "2025-07-14"),
        (8, A, "UMBI", "2025-07-15"),
        **FINANCE_TABLES["claim_ledger"][1],
    )
    + FINANCE_TABLES["claim_ledger"][:4],
}
PAYMENTS = [
    (1, 4, 100),
    (1, 5, 100),
    (1, 6, 20),
    (2, 5, 200),
    (2, 6, 50),
    (3, 6, 40),
    (3, 7, 9),
]
LOSS_DEVELOPMENT_TABLES = FINANCE_TABLES | {
    "claim_ledger": [
        FINANCE_TABLES["claim_ledger"][1]
        | {"claim_number": claim, "acc_date": f"2025-0{month}-09", "amount": amount}
        for claim, month, amount in PAYMENTS
    ]
}
JUNE_FILTER = "period_start = '2025-06-01'"
# June earns 10 days at 1.00 and 20 days at 2.00, leaving 184 days at 2.00 unearned.
EXPERIENCE_CASE = JobTestCase(
    FINANCE_TABLES,
    [
        ("UMB", 204, 4, 200, 0, 20.4, 50, 368, 272, 102, 0.5, 10.2, 730, 1),
        ("POL", 0, 0, 0, 8, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("LAT", 0, 0, 0, 15, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
    "coverage grosswritten cancelled netwritten fees commission EarnedPrem UnearnedPrem Incurred paid loss_ratio "
    "avg_commission inforce_prem inforce_policies",
    f"{JUNE_FILTER} AND date_range = 1",
)

CASES = {
    "experience_report": EXPERIENCE_CASE,
    "experience_breakdown": EXPERIENCE_CASE._replace(where="true"),
    "experience_control_totals": JobTestCase(
        FINANCE_TABLES,
        [(1, 200, 23, 50, 730), (2, 565, 0, 201, 0), (3, 565, 0, 201, 0)],
        "date_range netwritten fees EarnedPrem inforce_prem",
        "checked",
    ),
    "month_end_close": JobTestCase(
        FINANCE_TABLES,
        [
            ("transaction_register", 200),
            ("premium_loss_report", 565),
            ("experience_report", 200),
            ("experience_breakdown", 200),
            ("only_in_policy", 565),
            ("only_in_billing", 0),
        ],
        "table_name control_total",
    ),
    "premium_loss_report": JobTestCase(
        FINANCE_TABLES,
        [
            ("2025-01-01", "40", "PA", "AV", "UMB", 365, 365, 36.5, 0, 0),
            ("2025-06-01", "40", "PA", "AV", "UMB", 204, 200, 20.4, 92, 10),
        ],
    ),
    "written_premium_by_range": JobTestCase(
        FINANCE_TABLES,
        [(1, 204, 4, 200, 20.4, 10.2), (2, 569, 4, 565, 56.9, 10.1)],
        "date_range grosswritten cancelled netwritten commission avg_commission",
        "reporting_month = '2025-06-01' AND date_range < 3",
    ),
    "earned_premium": JobTestCase(
        FINANCE_TABLES,
        [
            ("2025-01-01", 201),
            ("2025-06-01", 50),
            ("2025-01-01", 263),
            ("2025-07-01", 62),
        ],
        "period_start earned_prem",
        "period_end >= '2025-07-01'",
    ),
    # Booked in February but effective 1 January, so March earns all 90 days again instead of 31.
    "earned_premium_catch_up": JobTestCase(
        FINANCE_TABLES
        | {"policy_versions": [VERSIONS[0] | {"txn_date": "2025-02-10"}]},
        [(90, 31, 59)],
        "earned_prem overlap_prem catch_up_prem",
        "period_start = '2025-03-01'",
    ),
    "daily_earned_premium": JobTestCase(
        FINANCE_TABLES,
        [("2025-06-10", "AV", "UMBI", 1, 1), ("2025-06-11", "AV", "UMBI", 1, 2)],
        where="earned_date IN ('2024-12-31', '2025-06-10', '2025-06-11', '2025-07-15')",
    ),
    "unearned_premium": JobTestCase(
        FINANCE_TABLES,
        [
            ("2025-06-01", "AV", "UMB", 214),
            ("2025-07-01", "AV", "UMB", 368),
            ("2025-08-01", "AV", "UMB", 306),
        ],
        where="period_end NOT BETWEEN '2025-01-01' AND '2025-05-01'",
    ),
    "in_force_premium": JobTestCase(
        FINANCE_TABLES,
        [
            ("2025-06-01", "AV", "UMB", 365, 1),
            ("2025-07-01", "AV", "UMB", 730, 1),
            ("2025-08-01", "AV", "UMB", 730, 1),
        ],
        where="period_end NOT BETWEEN '2025-01-01' AND '2025-05-01'",
    ),
    "incurred_and_paid_losses": JobTestCase(
        FINANCE_TABLES,
        [
            ("2025-06-01", "UMB", 272, 102),
            ("2025-01-01", "UMB", 272, 142),
            ("2025-01-01", "UMB", 272, 142),
        ],
        "period_start coverage incurred paid",
    ),
    "losses_without_premium_activity": JobTestCase(
        FINANCE_TABLES,
        [("2025-05-01", "AV", 1, 40, 1, 40), ("2025-06-01", "AV", 1, 120, 0, 0)],
    ),
    "fee_income": JobTestCase(
        FINANCE_TABLES,
        [
            ("2025-06-01", "AV", "POL", 2, 8),
            ("2025-06-01", "AV", "LAT", 1, 15),
            ("2025-07-01", "AV", "EFT", 1, 1),
        ],
    ),
    "statement_fee_totals_sql": JobTestCase(
        FINANCE_TABLES, [("scheduled", "AV", 1, 1, 3), ("adhoc", "AV", 1, 1, 2)]
    ),
    "harmonize_report_codes": JobTestCase(
        FINANCE_TABLES,
        [
            ("policy", "40", "PA", "UMBI", "UMB", "House", "PA - Auto", "Uninsured", 3),
            ("claim", "40", "PA", "UMBI", "UMB", "House", "PA - Auto", "Uninsured", 5),
            ("fee", "40", "PA", "POL", "POL", "House", "PA - Auto", None, 2),
        ],
    ),
    "transaction_register": JobTestCase(
        FINANCE_TABLES,
        [
            ("000000001", "06/11/2025", "Endorsement", 730, 204, 0, 0),
            ("000000002", "06/11/2025", "Cancellation - Flat", -4, -4, -2, 1),
            ("000000001", "06/30/2025", "Late Fee", 0, 0, 15, 15),
            ("000000001", "07/15/2025", "EFT Fee", 0, 0, 1, 1),
        ],
        "policynumber transaction_eff_date transaction_type inforce_prem written_prem inforce_fees written_fees",
    ),
    "register_coverage_tie_out": JobTestCase(
        FINANCE_TABLES, [("2025-06-01", "AV", 200, 200, 0, 0)], where=JUNE_FILTER
    ),
    "refresh_report_periods": JobTestCase(
        LATE_BOOKING_TABLES,
        [("2024-12-01", 1, 365, "2025-06-10"), ("2025-06-01", 1, -4, "2025-07-15")],
        "period_start transactions written_premium run_date",
    ),
    "report_restatements": JobTestCase(
        LATE_BOOKING_TABLES,
        [
            ("2025-01-01", "AV", "UMB", 365, 569, 204, "restated"),
            ("2025-05-01", "AV", "UMB", 0, -4, -4, "new"),
        ],
    ),
    "stream_daily_premium": JobTestCase(
        FINANCE_TABLES,
        [
            ("2024-12-20", "ALDER", "New Business", 1, 365),
            ("2025-06-10", "ALDER", "Endorsement", 1, 204),
            ("2025-06-10", "ALDER", "Cancellation", 1, -4),
        ],
    ),
    "agency_scorecard": JobTestCase(
        FINANCE_TABLES, [("A1", "First Agency", 2, 1, 569, 565, 142, 142 / 569)]
    ),
    "loss_development_triangle": JobTestCase(
        FINANCE_TABLES,
        [
            *(("2025-05-01", "UMBI", age, 1, 40, 0) for age in (0, 1, 2)),
            *(("2025-06-01", "UMBI", age, 1, 102, 272) for age in (0, 1)),
        ],
    ),
    # Cumulative paid loss develops from 300 to 450 in the second month, and from 200 to 220 in the third.
    "chain_ladder_reserves": JobTestCase(
        LOSS_DEVELOPMENT_TABLES,
        [
            ("2025-04-01", 2, 220, 1, 0),
            ("2025-05-01", 1, 250, 1.1, 25),
            ("2025-06-01", 0, 40, 1.65, 26),
        ],
        "report_month age paid to_ultimate unpaid",
    ),
    "approx_claim_size_quantiles": JobTestCase(
        FINANCE_TABLES, [("AV", "UMBI", 2, 120, 40, 120, 120)]
    ),
    "approx_policy_counts": JobTestCase(
        FINANCE_TABLES,
        [
            ("state_month", "UMBI", "2024-12-01", "AV", 1),
            ("state_month", "UMBI", "2025-06-01", "AV", 2),
            ("month", "UMBI", "2024-12-01", None, 1),
            ("month", "UMBI", "2025-06-01", None, 2),
            ("all", "UMBI", None, None, 2),
        ],
    ),
    "claim_loss_run": JobTestCase(
        MIXED_CLAIM_TABLES,
        [
            (1, 4, 92, 10, 28, 272, "more", "in_force"),
            (3, 1, 120, 0, 0, 0, None, "no_version"),
            (4, 1, 120, 0, 0, 0, "new", "in_force"),
            (5, 1, 120, 0, 0, 0, "new", "expired"),
            (6, 1, 120, 0, 0, 0, "more", "not_carried"),
            (7, 1, 120, 0, 0, 0, "off", "cancelled"),
        ],
        "claim_number movements paid_loss paid_expense recoveries incurred policy_ref cover",
    ),
    "cancellation_risk_model": JobTestCase(
        FINANCE_TABLES
        | {
            "policy_versions": [
                *VERSIONS,
                CANCELLATION,
                VERSIONS[0] | {"policy_ref": "b", "policy_number": B},
            ]
        },
        [(A, "2025-01-01", False), (B, "2025-01-01", True)],
        "policy_number effective_date cancelled",
        "risk BETWEEN 0 AND 1",
    ),
}
