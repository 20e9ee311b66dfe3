"""Test cases for the policy history, listing, vehicle and trucking jobs."""

import json

from tests.support import make_code_rows
from tests.worked import A, B, C, D, E, F, JobTestCase, make_code_list, table

STATUS_CODES = [
    *make_code_list("INACTIVE_STATUS", "Expired", "Policy Cancelled"),
    *make_code_list("ENDED_STATUS", "Policy Cancelled"),
]

# Policy A is cancelled, reinstated ten days later, given a backdated endorsement and renewed once.
POLICY_HISTORY_TABLES = {
    "policy_versions": table(
        "policy_ref txn_number txn_type txn_date txn_effective_date annual_premium oos_group effective_premium",
        ("1", 1, "NEW", "2024-06-20", "2024-07-01", 100),
        ("2", 2, "Cancel", "2024-09-01", "2024-09-01", 0),
        ("3", 3, "Reinstate", "2024-09-11", "2024-09-11", 100, 7, 80),
        ("4", 4, "Endorsement", "2024-10-15", "2024-09-21", 120, 7, 15),
        policy_number=A,
        txn_status="Committed",
        effective_date="2024-07-01",
        expiration_date="2025-07-01",
    )
    + table(
        "policy_ref policy_number previous_policy_number annual_premium txn_status",
        ("5", f"{A}-1", A, 130, " Committed"),
        ("6", B, B),
    ),
    "policy_current": table(
        "policy_ref policy_number txn_number policy_status expiration_date",
        ("c1", A, 4, "Renewed"),
        ("c2", f"{A}-2", 1, "Active Policy"),
        ("c3", f"{A}-10", 1, "Active Policy"),
        ("c4", f"{A}-10", 2, "Expired", "2025-07-01"),
        bind_date="2024-01-01",
    ),
    "code_lists": STATUS_CODES,
}


def make_status_history(*changes: tuple[str, str]) -> list[dict]:
    return table(
        "new_status changed_date",
        *((status, f"2025-03-{day_time}") for status, day_time in changes),
    )


QUOTE_TABLES = {
    "policy_versions": table(
        "policy_ref policy_status status_history",
        (
            "1",
            None,
            make_status_history(
                ("Submission", "01T08:00"),
                ("Policy In Force", "01T09:30"),
                ("Policy In Force", "09"),
            ),
        ),
        (
            "2",
            None,
            make_status_history(
                ("Quote Offered", "02T00:00"), ("Policy In Force", "02T02:30")
            ),
        ),
        (
            "3",
            "Submission Declined",
            make_status_history(("Submission", "03"), ("Submission Declined", "04")),
        ),
        txn_type="NEW",
        first_name=" ",
        last_name="",
        display_name="Haulers Ltd",
    ),
    "vehicles": table("policy_ref", ("1",), ("3",), ("3",)),
}

PAY_PLANS = [
    {"PPDescription": "Full", "IsSelected": False},
    {
        "PPDescription": "Monthly",
        "IsSelected": "true",
        "DownPaymentAmount": 20,
        "Installments": table("Date DownPay", ("2025-09-01", 7), ("2025-08-01", 9)),
    },
]
INSURED_POLICY = {
    "policy_ref": "1",
    "policy_number": A,
    "client": "ALDER",
    "first_name": "mARY-ann",
    "last_name": "o'lin",
    "street": "12  Elm Row",
    "po_box": "9",
    "agency_code": "A1",
    "agency_name": "First",
    "agent_code": "L1",
    "effective_date": "2025-06-30",
    "txn_effective_date": "2025-06-15",
    "txn_status": "Committed",
    "txn_type": "Reinstate",
    "policy_status": "Policy Cancelled",
    "effective_premium": 55,
    "last_updated_on": "2025-07-02T23:00",
    "payplan_json": json.dumps(PAY_PLANS),
    "communications": table(
        "type value",
        ("Email", "m@example.test"),
        ("PhNo", "2"),
        ("PhNo", "1"),
        sub_type="Primary",
    ),
}
LISTING_TABLES = {
    "policy_versions": [INSURED_POLICY],
    "policy_current": [
        INSURED_POLICY,
        INSURED_POLICY
        | {"policy_ref": "2", "policy_number": B, "policy_status": "Renewed"},
        INSURED_POLICY
        | {
            "policy_ref": "3",
            "policy_number": C,
            "policy_status": "Expired",
            "agency_code": "A2",
        },
    ],
    "code_lists": [
        *STATUS_CODES,
        *make_code_rows("AGENCY", {"A1": "First Ltd"}),
        *make_code_list("AGENCY_LOCATION", "L1", maps_to="A1", description="Ashby"),
    ],
}

# Policy A adds a vehicle in May, then has a version with no coverage rows. Policy B is cancelled in May.
FLEET_TABLES = {
    "policy_versions": table(
        "policy_ref policy_number txn_effective_date txn_type expiration_date",
        ("a1", A, "2025-01-01", "NEW", "2026-01-01"),
        ("a2", A, "2025-05-01", "Endorsement", "2026-01-01"),
        ("a3", A, "2025-08-01", "Endorsement", "2026-01-01"),
        ("b1", B, "2025-01-01", "NEW", "2026-01-01"),
        ("b2", B, "2025-05-01", "Cancellation", "2026-01-01"),
        ("c1", C, "2025-01-01", "NEW", "2025-07-15"),
        ("d1", D, "2025-04-01", "NEW", "2026-01-01"),
        ("e1", E, "2025-01-01", "NEW", "2026-01-01"),
        ("f1", F, "2025-01-01", "NEW", "2026-01-01"),
        ("f2", F, "2025-07-15", "Endorsement", "2026-01-01"),
        txn_status="Committed",
        policy_status="Active Policy",
        bind_date="2025-01-01",
    ),
    "policy_current": table(
        "policy_ref policy_number policy_status",
        ("1", A, "Active Policy"),
        ("2", B, "Active Policy"),
        ("3", B, "Policy Cancelled"),
        ("4", F, "Active Policy"),
        is_non_owner="0",
        txn_date="2025-05-01",
    ),
    "vehicles": table(
        "policy_ref unit_id postal_code coll_deductible",
        *(
            (ref, "1", "11111", "NoCov")
            for ref in ("a1", "a2", "a2", "b1", "c1", "d1", "e1", "f1")
        ),
        ("a2", "2", "222220001", "high"),
        status="Valid",
        is_deleted="0",
        otc_deductible="250",
        street="5 Oak Way",
    ),
    "vehicle_coverages": table(
        "policy_ref unit_id description premium",
        *((ref, "1", "COMP", 10) for ref in ("a1", "a2", "b1", "c1", "d1", "e1", "f1")),
        ("a2", "2", "COMP", 20),
        ("a2", "2", "COLL", 50),
        ("a2", "2", "COLL", 50),
        name="CMP",
        annual_premium=1,
    ),
    "code_lists": STATUS_CODES,
}

# A 400-day term with 100 days earned, endorsed 50 days before the run date.
TRUCKING_TABLES = {
    "policy_versions": [
        {
            "policy_ref": "t",
            "policy_number": A,
            "product": "Trucking",
            "txn_status": "Committed ",
            "txn_type": "Endorsement",
            "effective_date": "2025-04-06",
            "txn_effective_date": "2025-05-26",
            "expiration_date": "2026-05-11",
            "annual_premium": 8000.02,
            "effective_premium_with_fees": 1,
            "new_business_rate": 10,
            "premium_factors": table(
                "name annual_premium", ("Hired", 100), ("Hired", 300), ("Unlisted", 5)
            ),
            "billing_plans": ["Agency", "Weekly"],
            "providers": table("name other_name", ("Zed",), (" other ", " Acme ")),
            "addresses": table(
                "segment_id city city_code",
                ("1", "Old", "XX"),
                ("2", "Ashby", "AV"),
                description="Company Address",
            ),
        }
    ],
    "vehicles": table(
        "status", ("Active",), ("Valid",), ("Valid",), ("Invalid",), policy_ref="t"
    ),
    "code_lists": make_code_rows("TRUCK_GROUP", {"Hired": "AL"}, "maps_to"),
}

CASES = {
    "transaction_validity_intervals": JobTestCase(
        POLICY_HISTORY_TABLES,
        [
            (1, "2024-09-01", 62, False),
            (2, "2024-09-11", 10, False),
            (3, "2024-09-21", 10, False),
        ]
        + [(4, "2025-07-01", 283, True)],
        "position valid_to days backdated",
    ),
    "month_end_policy_snapshots": JobTestCase(
        POLICY_HISTORY_TABLES,
        [
            ("2024-09-01", "1", "1", False),
            ("2024-10-01", "4", "3", True),
            ("2024-11-01", "4", "4", False),
        ],
        "cutoff effective_ref known_ref restated",
        "cutoff BETWEEN '2024-09-01' AND '2024-11-01'",
    ),
    "coverage_lapse_gaps": JobTestCase(
        POLICY_HISTORY_TABLES, [("2", A, None, "2024-09-01", "2024-09-11", 10, True)]
    ),
    "out_of_sequence_survivors": JobTestCase(
        POLICY_HISTORY_TABLES, [(A, 7, "4", 4, "Committed", 15, 1, 80)]
    ),
    "stream_open_cancellation_notices": JobTestCase(
        POLICY_HISTORY_TABLES,
        [(A, "reinstated", "2024-09-11 00:00:00", "2024-09-11", 0)],
    ),
    "policy_lineage": JobTestCase(
        POLICY_HISTORY_TABLES,
        [
            (A, A, 0, "2024-07-01", False),
            (f"{A}-1", A, 1, "2024-07-01", False),
            (B, None, None, None, True),
        ],
    ),
    "renewal_retention": JobTestCase(
        POLICY_HISTORY_TABLES, [("2025-07-01", "AV", None, 1, 1, 1, 120, 130)]
    ),
    "merge_keep_newest": JobTestCase(
        POLICY_HISTORY_TABLES,
        [(A, 4, "current", "c1", "Renewed", None, None, 1)],
        where="dropped > 0",
    ),
    "lapsed_policies": JobTestCase(
        POLICY_HISTORY_TABLES, [(A, f"{A}-10", 10, 3, "2025-07-01", 14, None, None)]
    ),
    "current_status_conflicts": JobTestCase(
        POLICY_HISTORY_TABLES,
        [(f"{A}-10", 2, "Active Policy, Expired", False, True, False)],
    ),
    "quote_to_bind_funnel": JobTestCase(
        QUOTE_TABLES, [("2025-03-01", None, 3, 2, 1, 2, 1, 2 / 3, 2)]
    ),
    "status_timeline": JobTestCase(
        QUOTE_TABLES,
        [
            (
                "Version",
                "Haulers Ltd",
                "2025-03-01 08:00:00",
                "2025-03-01 09:30:00",
                "2025-03-04 00:00:00",
                None,
            )
        ],
        "source insured_name submitted_at in_force_at declined_at approved_at",
    ),
    "purge_policy_keys": JobTestCase(
        QUOTE_TABLES,
        [
            ("policy_versions", True, 3, 1, 2, 2),
            ("vehicles", True, 3, 2, 1, 1),
            ("billing_terms", False, 0, 0, 0, None),
        ],
        where="rows_before > 0 OR NOT has_key_column",
    ),
    "primary_contacts": JobTestCase(
        LISTING_TABLES, [("1", A, "1, 2", "m@example.test")], where="policy_ref = '1'"
    ),
    "active_policies_by_agency": JobTestCase(
        LISTING_TABLES,
        [(B, "AVPA", "000000002", "12", "Elm Row")],
        "policy_number prefix serial building_number street_name",
    ),
    "pending_cancellation_calls": JobTestCase(
        LISTING_TABLES,
        [("1", "Mary-Ann O'Lin", "Ashby"), ("2", "Mary-Ann O'Lin", "Ashby")],
        "phone insured_name agency_city",
    ),
    "cancelled_policy_extract": JobTestCase(
        LISTING_TABLES,
        [(2, "2", "12  Elm RowPO Box 9"), (3, "1", "12  Elm RowPO Box 9")],
        "contact_no phone mailing_address",
    ),
    "daily_transactions": JobTestCase(
        LISTING_TABLES,
        [
            (
                "Reinstatement",
                "Mary-ann O'lin",
                "Monthly",
                20,
                7,
                55,
                True,
                "First Ltd (A1)",
                "L1",
            ),
            (
                "Expiration",
                "Mary-ann O'lin",
                None,
                None,
                None,
                None,
                None,
                "First (A2)",
                None,
            ),
        ],
        "transaction_type named_insured plan_name plan_down_payment plan_installment premium_needed eligible "
        "master_agency location_code",
    ),
    "daily_transaction_listing": JobTestCase(
        LISTING_TABLES,
        [(A, "Reinstatement", "20250702"), (C, "Expiration", "20250702")],
        "policy_number transaction_type date_id",
    ),
    "pending_signatures": JobTestCase(
        LISTING_TABLES,
        [
            (
                "Monthly",
                "mARY-ann o'lin",
                "First (A1)",
                " (L1)",
                "First Ltd (A1)",
                "Ashby (L1)",
                "20250630",
                1,
            )
        ],
        "pay_plan named_insured agency_label agent_label master_agency master_location date_id cancelled_flag",
    ),
    "cat_exposure_detail": JobTestCase(
        FLEET_TABLES,
        [
            ("a2", "1", "COMP", 10, 0, "5", "Oak Way"),
            ("a2", "2", "COMP", 20, None, "5", "Oak Way"),
            ("a2", "2", "COLL", 50, None, "5", "Oak Way"),
            ("f1", "1", "COMP", 10, 0, "5", "Oak Way"),
        ],
        "policy_ref unit_id description premium coll_deductible street_number street_name",
    ),
    "cat_exposure_by_vehicle": JobTestCase(
        FLEET_TABLES,
        [
            ("a2", "1", "COMP", 10, 250),
            ("a2", "2", "COMP+COLL", 70, 250),
            ("f1", "1", "COMP", 10, 250),
        ],
        "policy_ref unit_id description premium otc_deductible",
    ),
    "cat_exposure_ended": JobTestCase(
        FLEET_TABLES,
        [(B, "b1", "COMP", 10)],
        "policy_number policy_ref description premium",
    ),
    "cat_exposure_movement": JobTestCase(
        FLEET_TABLES,
        [
            (A, "changed", 1, 10, 2, 80, 70),
            (B, "cancelled", 1, 10, 0, 0, -10),
            (C, "expired", 1, 10, 0, 0, -10),
            (D, "added", 0, 0, 1, 10, 10),
            (E, "unchanged", 1, 10, 1, 10, 0),
            (F, "cover_removed", 1, 10, 0, 0, -10),
        ],
    ),
    "top_exposure_postal_codes": JobTestCase(
        FLEET_TABLES,
        [("AV", 1, "22222", 1, 1, 70, 0.7), ("AV", 2, "11111", 3, 3, 30, 0.3)],
    ),
    "duplicate_key_audit": JobTestCase(
        FLEET_TABLES,
        [("vehicle", "a2", "1", None, 2, 1), ("coverage", "a2", "2", "CMP", 3, 2)],
    ),
    "profile_vehicle_columns": JobTestCase(
        FLEET_TABLES,
        [
            ("coll_deductible", 9, 0, 0, 2, "NoCov", "high", 1),
            ("city", 9, 9, 0, 0, None, None, None),
        ],
        where="column_name IN ('coll_deductible', 'city')",
    ),
    "rebuild_nested_records": JobTestCase(
        FLEET_TABLES,
        [
            (
                "a2",
                "2",
                (A, (None, "Endorsement", "Committed", None)),
                (None, "222220001"),
                (("CMP", 3),),
            )
        ],
        where="unit_id = '2'",
    ),
    "trucking_premium_statement": JobTestCase(
        TRUCKING_TABLES,
        [("2025 - 2026", 100, 2000.01, 6000.02, 400, 100, 300, 0, 800, "$2,000.01")],
        "term_group earned_days earned_total unearned_total written_al earned_al unearned_al written_pd commission "
        "earned_text",
    ),
    "trucking_statement_as_printed": JobTestCase(
        TRUCKING_TABLES,
        [("$8,000.02", "$100.00", "Direct Bill", 0.38)],
        "written_total earned_al billing_plan prorated_trucks",
    ),
    "trucking_policy_profile": JobTestCase(
        TRUCKING_TABLES, [(A, "t", "Direct Bill", "Ashby", "AV", "Acme, Zed")]
    ),
    "prorated_truck_count": JobTestCase(
        TRUCKING_TABLES, [(A, "t", 3, "2025-05-26", "2025-07-15", None, 0.38)]
    ),
}
