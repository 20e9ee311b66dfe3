from datetime import datetime

import pytest

from bordereau.plans.reconcile import reconcile_policy_billing
from bordereau.reconciliation.ledgers import reconciliation_ledger
from bordereau.reconciliation.variance import premium_variance_by_policy
from bordereau.sources.store import StoredTable
from tests.support import make_code_rows, collect_sorted_rows

# Amounts posted by billing for each policy. Every policy has a written premium of 100.
POSTED_AMOUNTS = {
    "copies": [100, 100, 100],
    "mixed": [100, 25, -25, 0, 7],
    "cents": [100.60],
    "accepted": [500],
}


@pytest.fixture
def source(book):
    version = {
        "txn_status": "Committed",
        "txn_type": "NEW",
        "policy_status": "Active Policy",
        "effective_date": "2025-01-01",
        "last_updated_on": "2025-01-01",
        "effective_premium": 100,
    }
    posting = {
        "effective_date": "2025-01-01",
        "time_stamp": "2025-07-15 11:30",
        "fee1": 2,
        "tax6": 1,
    }
    return book(
        policy_versions=[
            version | {"policy_ref": policy, "policy_number": f"{policy}-1"}
            for policy in POSTED_AMOUNTS
        ],
        billing_transactions=[
            posting | {"policy_num": policy, "premium": amount}
            for policy in POSTED_AMOUNTS
            for amount in POSTED_AMOUNTS[policy]
        ],
        code_lists=make_code_rows("RECON_EXCEPTION", {"accepted-1": None}),
    )


def test_unmatched_rows_are_classified_and_stored(spark, source, target):
    mismatches_df = reconcile_policy_billing(spark, source, target=target)
    assert collect_sorted_rows(
        mismatches_df,
        "policy_number",
        "amount",
        "occurrence",
        "variance",
        "variance_bucket",
        "category",
    ) == [
        ("copies-1", 100, 2, -200, "High", "True Mismatch"),
        ("copies-1", 100, 3, -200, "High", "Duplicate"),
        ("mixed-1", -25, 1, -7, "Low", "Reversal"),
        ("mixed-1", 0, 1, -7, "Low", "Zero Reversal"),
        ("mixed-1", 7, 1, -7, "Low", "True Mismatch"),
        ("mixed-1", 25, 1, -7, "Low", "Reversal"),
    ]
    policy_only_df, billing_only_df = (
        StoredTable(spark, f"{target}/only_in_{side}").read()
        for side in ("policy", "billing")
    )
    assert (len(policy_only_df.columns), policy_only_df.count()) == (19, 0)
    assert collect_sorted_rows(billing_only_df.where("IsDuplicate = 1")) == [
        ("copies-1", "2025-01-01", None, 100, None, 3, 3, "Billing")
        + (100, 300, -200, 200, "High", 3, 10, 0, 1, 0, "Duplicate")
    ]


def test_exceptions_and_variance_threshold_are_configurable(spark, source):
    mismatches_df = reconcile_policy_billing(
        spark, source, exceptions=["copies-1", "mixed-1"], min_variance=0.5
    )
    assert collect_sorted_rows(mismatches_df.select("policy_number").distinct()) == [
        ("accepted-1",),
        ("cents-1",),
    ]


def test_ledger_filters_by_policy_number(spark, source):
    ledger_df = reconciliation_ledger(spark, source, policy_numbers=["cents-1"])
    assert collect_sorted_rows(ledger_df, "source", "amount", "fees_and_taxes") == [
        ("Billing", 100.6, 3),
        ("Policy", 100, 0),
    ]


def test_unsettled_rows_are_excluded(spark, source):
    variance_df = premium_variance_by_policy(
        spark, source, run_at=datetime(2025, 7, 15, 11, 59, 59)
    )
    assert collect_sorted_rows(
        variance_df.select("billing_rows", "variance").distinct()
    ) == [(0, 100)]
