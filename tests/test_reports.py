"""Tests for report parameters and published views."""

from datetime import date

from bordereau.reports.agencies import active_policies_by_agency
from bordereau.reports.billing import statement_fee_totals_sql
from bordereau.reports.exposure import cat_exposure_by_vehicle, cat_exposure_ended
from bordereau.reports.transactions import daily_transactions, pending_signatures
from bordereau.reports.trucking import trucking_premium_statement
from tests.support import make_code_rows, collect_sorted_rows

POLICY_NUMBER = "AVPA000000001"
VERSION = {
    "policy_ref": "v1",
    "policy_number": POLICY_NUMBER,
    "client": "BIRCH",
    "policy_status": "Active Policy",
    "is_non_owner": "0",
    "txn_status": "Committed",
    "txn_type": "NEW",
    "bind_date": "2025-01-01",
    "effective_date": "2025-01-01",
    "txn_effective_date": "2025-01-01",
    "expiration_date": "2025-07-01",
}
VEHICLE = {
    "policy_ref": "v1",
    "unit_id": "1",
    "status": "Valid",
    "is_deleted": "0",
    "otc_deductible": "500",
}
COVERAGE_LINES = [
    {"policy_ref": "v1", "unit_id": "1", "description": coverage, "premium": 10}
    for coverage in ("COMP", "COLL", "COLL")
]


def test_exposure_uses_older_version_when_newer_has_no_damage_coverage(spark, book):
    newer_version = VERSION | {"policy_ref": "v2", "txn_effective_date": "2025-02-01"}
    source = book(
        policy_versions=[VERSION, newer_version],
        policy_current=[VERSION],
        vehicles=[VEHICLE],
        vehicle_coverages=COVERAGE_LINES,
    )
    cat_exposure_by_vehicle(spark, source)
    exposure_df = spark.sql(
        "SELECT policy_ref, description, premium FROM cat_exposure_by_vehicle"
    )
    assert collect_sorted_rows(exposure_df) == [("v1", "COMP+COLL", 20)]
    assert cat_exposure_by_vehicle(spark, source, as_of=date(2024, 12, 31)).isEmpty()


def test_ended_exposure_filters_by_policy_numbers(spark, book):
    expired_version = VERSION | {"policy_status": "Expired", "txn_date": "2025-07-01"}
    source = book(
        policy_versions=[VERSION],
        policy_current=[expired_version],
        vehicles=[VEHICLE],
        vehicle_coverages=COVERAGE_LINES,
    )
    counts = [
        cat_exposure_ended(spark, source, policy_numbers=numbers).count()
        for numbers in ([POLICY_NUMBER], ["other"], [])
    ]
    assert counts == [1, 0, 0]


def test_agency_view_respects_as_of_date(spark, book):
    source = book(policy_current=[VERSION])
    for as_of, expected in ((date(2025, 1, 1), 1), (date(2024, 12, 31), 0)):
        active_policies_by_agency(spark, source, as_of)
        assert spark.table("active_policies_by_agency").count() == expected


def test_cancelled_policy_is_eligible_for_reinstatement_for_fifteen_days(spark, book):
    source = book(policy_versions=[VERSION | {"policy_status": "Policy Cancelled"}])
    for day, status in (
        (16, "Eligible for Reinstatement"),
        (17, "Not Eligible for Reinstatement"),
    ):
        daily_transactions(spark, source, "BIRCH", date(2025, 1, day))
        listing_df = spark.table("daily_transaction_listing")
        assert (
            len(listing_df.columns),
            collect_sorted_rows(listing_df, "reinstatement_status"),
        ) == (22, [(status,)])


def test_pending_signatures_filters_by_status_and_includes_contacts(spark, book):
    phone = {"type": "PhNo", "sub_type": "Primary", "value": "made-up"}
    unsigned_version = VERSION | {
        "policy_ref": "v2",
        "policy_status": "Signature Pending",
        "communications": [phone],
    }
    listing_df = pending_signatures(
        spark,
        book(policy_versions=[VERSION, unsigned_version]),
        "BIRCH",
        ["Signature Pending"],
        True,
    )
    assert collect_sorted_rows(listing_df, "policy_ref", "phones", "emails") == [
        ("v2", "made-up", None)
    ]


def test_trucking_statement_formats_values_for_printing(spark, book):
    policy = VERSION | {
        "product": "Trucking",
        "annual_premium": 3620,
        "new_business_rate": 12.5,
        "premium_factors": [{"name": "Cargo", "annual_premium": 362}],
        "billing_plans": ["Weekly"],
    }
    policy_without_rate = policy | {
        "policy_ref": "v2",
        "policy_number": "other",
        "new_business_rate": None,
    }
    group_codes = make_code_rows("TRUCK_GROUP", {"Cargo": "IM"}, "maps_to")
    source = book(
        policy_versions=[policy, policy_without_rate],
        vehicles=[VEHICLE] * 3,
        code_lists=group_codes,
    )
    trucking_premium_statement(spark, source, date(2025, 3, 1))
    columns = (
        "earned_total",
        "unearned_im",
        "written_al",
        "commission_rate",
        "commission",
        "prorated_trucks",
    )
    assert collect_sorted_rows(
        spark.table("trucking_statement_as_printed"),
        "policy_ref",
        "billing_plan",
        *columns
    ) == [
        ("v1", "Direct Bill", "$1,180.00", "$244.00", "$0.00", "0.13", "$452.50", 0.98),
        ("v2", "Direct Bill", "$1,180.00", "$244.00", "$0.00", "", "", 0),
    ]


def test_fee_report_registers_global_temp_views_and_is_idempotent(spark, book, target):
    fees = [
        {"ledger": "STATEMENT_FEE", "entry_date": day, "amount": 5}
        for day in ("2025-01-31", "2025-02-09")
    ]
    source = book(billing_entries=fees)
    for _ in range(2):
        totals_df = statement_fee_totals_sql(spark, source, date(2025, 2, 10), target)
    assert collect_sorted_rows(totals_df, "run_kind", "total") == [
        ("adhoc", 5),
        ("scheduled", 5),
    ]
    assert spark.newSession().table("global_temp.billing_entries").count() == 2
