"""Hand-calculated accounting cases. The base policy runs 181 days with one coverage of 362.00, or 2.00 per day."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bordereau.accounting.earning import (
    calculate_daily_earned_premium,
    calculate_earned_premium,
    calculate_unearned_premium,
)
from bordereau.accounting.in_force import calculate_in_force
from bordereau.accounting.losses import aggregate_losses_by_period
from bordereau.accounting.vocabulary import add_claim_codes
from bordereau.accounting.written import (
    get_reportable_premium,
    aggregate_written_by_period,
)
from bordereau.operators.periods import calendar_month, span, trailing_months
from tests.odd_book import CODE_LISTS
from tests.support import make_code_rows, make_input_df, collect_sorted_rows

FEBRUARY = calendar_month(date(2025, 2, 1))
BASE_VERSION = {
    "txn_status": "Committed",
    "txn_type": "NEW",
    "effective_date": "2025-01-01",
    "expiration_date": "2025-07-01",
    "txn_effective_date": "2025-01-01",
    "txn_date": "2024-12-20",
}
MID_FEBRUARY_ENDORSEMENT = {
    "txn_type": "Endorsement",
    "txn_effective_date": "2025-02-15",
    "txn_date": "2025-02-15",
}
MID_FEBRUARY_CANCELLATION = MID_FEBRUARY_ENDORSEMENT | {
    "txn_type": "Cancellation",
    "policy_status": "Policy Cancelled",
}

# Each scenario has its own state code. A version is (overrides to BASE_VERSION, term premium per coverage line).
POLICY_HISTORIES = {
    "AA": [({}, [362])],
    "BB": [({"txn_date": "2025-01-10"}, [362])],
    "CC": [({}, [362]), (MID_FEBRUARY_ENDORSEMENT, [543])],
    "DD": [({}, [362]), (MID_FEBRUARY_CANCELLATION, [362])],
    "EE": [({}, [362, 362])],
    "FF": [({}, [362]), (MID_FEBRUARY_ENDORSEMENT | {"txn_date": "2025-03-01"}, [543])],
    "GG": [({"expiration_date": "2025-01-01"}, [362])],
    "HH": [({}, [0.03] * 3)],
}


@pytest.fixture(scope="module")
def stories(spark):
    versions, coverages = [], []
    for state, history in POLICY_HISTORIES.items():
        for txn_number, (overrides, premiums) in enumerate(history):
            ref = f"{state}{txn_number}"
            versions.append(
                BASE_VERSION
                | overrides
                | {"policy_ref": ref, "policy_number": state, "txn_number": txn_number}
            )
            coverages += [
                {"policy_ref": ref, "name": "BI", "annual_premium": premium}
                for premium in premiums
            ]
    return make_input_df(spark, "policy_versions", versions), make_input_df(
        spark, "vehicle_coverages", coverages
    )


def test_earned_premium_catches_up_on_backdating_and_ignores_later_bookings(stories):
    earned = dict(
        collect_sorted_rows(
            calculate_earned_premium(*stories, [FEBRUARY]),
            "policy_state",
            "earned_prem",
        )
    )
    assert earned == {
        "AA": 56,
        "BB": 118,
        "CC": 70,
        "DD": 28,
        "EE": 112,
        "FF": 56,
        "GG": 0,
        "HH": 0,
    }


def test_earned_premium_without_catch_up_counts_only_overlapping_days(stories):
    earned = dict(
        collect_sorted_rows(
            calculate_earned_premium(*stories, [FEBRUARY], catch_up=False),
            "policy_state",
            "earned_prem",
        )
    )
    assert earned["BB"] == 56


def test_daily_earned_premium_totals_include_later_bookings(stories):
    totals_df = (
        calculate_daily_earned_premium(*stories, FEBRUARY)
        .groupBy("policy_state")
        .sum("earned_prem")
    )
    assert dict(collect_sorted_rows(totals_df)) == {
        "AA": 56,
        "BB": 56,
        "CC": 70,
        "DD": 28,
        "EE": 112,
        "FF": 70,
        "HH": 0.013944,
    }


def test_unearned_premium_includes_every_vehicle_of_latest_transaction(stories):
    unearned = dict(
        collect_sorted_rows(
            calculate_unearned_premium(*stories, [FEBRUARY.period_end]),
            "policy_state",
            "unearned_prem",
        )
    )
    assert unearned == {
        "AA": 244,
        "BB": 244,
        "CC": 366,
        "DD": 0,
        "EE": 488,
        "FF": 244,
        "GG": 0,
        "HH": 0.06,
    }


def test_cancelled_and_expired_policies_are_not_in_force(stories):
    in_force = collect_sorted_rows(
        calculate_in_force(*stories, [FEBRUARY.period_end]),
        "policy_state",
        "inforce_prem",
        "inforce_policies",
    )
    assert in_force == [
        ("AA", 362, 1),
        ("BB", 362, 1),
        ("CC", 543, 1),
        ("EE", 724, 1),
        ("FF", 362, 1),
        ("HH", 0.09, 1),
    ]


def compute_written_premium(spark, *transactions):
    versions, coverages = [], []
    for index, (overrides, name, premium, rates) in enumerate(transactions):
        rate_rows = [
            {"commission_type": rate_type, "transaction_type": "NEW", "value": value}
            for rate_type, value in rates
        ]
        versions.append(
            BASE_VERSION
            | overrides
            | {"policy_ref": str(index), "commission_rates": rate_rows}
        )
        coverages.append(
            {"policy_ref": str(index), "name": name, "effective_premium": premium}
        )
    tables = {
        "policy_versions": versions,
        "vehicle_coverages": coverages,
        "code_lists": CODE_LISTS,
    }
    months = trailing_months(date(2025, 3, 1), 3)
    reportable_df = get_reportable_premium(
        *(make_input_df(spark, *table) for table in tables.items()), span(months)
    )
    return collect_sorted_rows(
        aggregate_written_by_period(reportable_df, months).drop(
            "period_end", "policy_state"
        )
    )


def test_gross_premium_excludes_cancellations(spark):
    new = ({}, "BI", 100, [("LBO", 10)])
    cancelled = ({"txn_type": "Cancellation"}, "BI", -40, [("LBO", 10)])
    assert compute_written_premium(spark, new, cancelled) == [
        ("2025-01-01", "BI", 100, 60, 6)
    ]


def test_premium_is_written_on_later_of_booking_and_effective_date(spark):
    dates = [
        ("2025-01-25", "2025-02-03"),
        ("2025-03-01", "2025-01-25"),
        (None, "2025-01-25"),
    ]
    rows = compute_written_premium(
        spark,
        *(({"txn_effective_date": e, "txn_date": d}, "BI", 1, []) for e, d in dates),
    )
    assert [row[0] for row in rows] == ["2025-02-01", "2025-03-01"]


def test_two_group_rates_double_premium_and_coverage_rate_only_adds_commission(spark):
    two_group_rates = ({}, "UMBI", 100, [("LBO", 10), ("LBO", 10), ("LBO", 5)])
    coverage_rate = ({}, "ADD", 100, [("ADD", 20)])
    unmatched = ({}, "XYZ", 100, [("LBO", 10)])
    assert compute_written_premium(
        spark, two_group_rates, coverage_rate, unmatched
    ) == [
        ("2025-01-01", "ADD", 0, 0, 20),
        ("2025-01-01", "UMB", 200, 200, 15),
    ]


def test_losses_are_net_of_recoveries_and_can_require_premium_activity(spark):
    base_movement = {
        "sup_valid": "1",
        "rev_trans_flg": "0",
        "company": "40",
        "cov_code": "BI",
        "policy_number": "P",
    }
    amounts = {"R": 1000, "C": 200, "P": 300, "E": 50, "S": 20}
    movements = [
        base_movement | {"acc_date": "2025-02-05", "opr_type": f"T{c}", "amount": a}
        for c, a in amounts.items()
    ]
    inputs = (
        make_input_df(spark, "claim_ledger", movements),
        make_input_df(spark, "code_lists", CODE_LISTS),
        [FEBRUARY],
    )
    assert collect_sorted_rows(
        aggregate_losses_by_period(*inputs),
        "incurred",
        "paid_loss",
        "paid_expense",
        "paid",
    ) == [(780, 280, 50, 330)]
    january_activity_df = spark.sql(
        "SELECT 'P' AS policy_number, DATE'2025-01-31' AS report_day"
    )
    assert aggregate_losses_by_period(*inputs, january_activity_df).isEmpty()


def test_single_digit_statistical_codes_optionally_fall_back_to_claim_code(spark):
    claims_df = make_input_df(spark, "claim_ledger", [{"cov_code": "SPE"}])
    codes_df = make_input_df(
        spark, "code_lists", make_code_rows("COVERAGE", {"SPE": "7"}, "maps_to")
    )
    assert collect_sorted_rows(
        add_claim_codes(claims_df, codes_df, "inner"), "coverage"
    ) == [("7",)]
    assert collect_sorted_rows(
        add_claim_codes(claims_df, codes_df, "inner", digit_codes_stay=False),
        "coverage",
    ) == [("SPE",)]


# Each case is a version's (effective date, booking date, end date, expected days earned in February 2025).
EARNED_DAYS_CASES = {
    "booked ahead, covers the month": ("01-01", "01-01", "07-01", 28),
    "booked ahead, starts within it": ("02-19", "01-01", "07-01", 10),
    "booked ahead, ends within it": ("01-01", "01-01", "02-08", 7),
    "booked ahead, lies within it": ("02-10", "02-10", "02-13", 3),
    "booked ahead, ended before it": ("01-01", "01-01", "01-20", 0),
    "booked ahead, starts after it": ("03-05", "01-01", "07-01", 0),
    "over when booked in the month": ("01-01", "02-01", "01-21", 20),
    "over when booked before the month": ("01-01", "01-31", "01-21", 0),
    "backdated, ends on the first day": ("01-01", "01-10", "02-01", 31),
    "backdated, ends within the month": ("01-01", "01-10", "02-11", 41),
    "backdated, ends with the month": ("01-01", "02-10", "03-01", 59),
    "backdated, runs past the month": ("01-11", "02-10", "07-01", 49),
    "backdated, ended before the month": ("01-01", "01-10", "01-21", 59),
}


def test_earned_days_for_all_date_orderings(spark):
    versions, coverages = [], []
    for name, (start, booked, end, _) in EARNED_DAYS_CASES.items():
        version = BASE_VERSION | {
            "policy_number": name,
            "txn_effective_date": f"2025-{start}",
            "txn_date": f"2025-{booked}",
        }
        versions += [
            version | {"policy_ref": name},
            version | {"policy_ref": "next", "txn_effective_date": f"2025-{end}"},
        ]
        coverages.append({"policy_ref": name, "name": name, "annual_premium": 181})
    tables = make_input_df(spark, "policy_versions", versions), make_input_df(
        spark, "vehicle_coverages", coverages
    )
    earned = dict(
        collect_sorted_rows(
            calculate_earned_premium(*tables, [FEBRUARY]), "coverage", "earned_prem"
        )
    )
    assert earned == {name: days for name, (*_, days) in EARNED_DAYS_CASES.items()}


@pytest.mark.parametrize("premium", ["9999999999999.99", "-9999999999999999.99"])
def test_extreme_premiums_keep_decimal_precision(spark, premium):
    versions_df = make_input_df(
        spark,
        "policy_versions",
        [BASE_VERSION | {"policy_ref": "v", "policy_number": "AA"}],
    )
    coverages_df = make_input_df(
        spark, "vehicle_coverages", [{"policy_ref": "v", "annual_premium": premium}]
    )
    daily_rate = (Decimal(premium) / 181).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    earned, unearned = (
        (days * daily_rate).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for days in (28, 122)
    )
    assert (
        calculate_earned_premium(versions_df, coverages_df, [FEBRUARY])
        .first()
        .earned_prem
        == earned
    )
    assert (
        calculate_unearned_premium(versions_df, coverages_df, [FEBRUARY.period_end])
        .first()
        .unearned_prem
        == unearned
    )
    assert (
        calculate_daily_earned_premium(versions_df, coverages_df, FEBRUARY)
        .first()
        .earned_prem
        == daily_rate
    )
