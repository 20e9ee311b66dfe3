"""Posting-level matching of the policy and billing ledgers within a time tolerance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.functions.money import MONEY
from bordereau.functions.policy_numbers import billing_number
from bordereau.operators.ordering import sequence_rows
from bordereau.reconciliation.ledgers import (
    IS_BILLING_SOURCE,
    IS_POLICY_SOURCE,
    SETTLING_MINUTES,
    TERM_KEY,
    filter_billable_versions,
)

MATCH_KEY = [*TERM_KEY, "amount"]
POSTING_SCHEMA = f"""
    source string, policy_num string, effective_date date, amount {MONEY}, posted_at timestamp_ntz, policy_ref string
"""


def build_ledger_postings(
    versions: DataFrame, transactions: DataFrame, codes: DataFrame
) -> DataFrame:
    """Union billable policy versions and all billing transactions into one schema. Supports streaming inputs."""
    billable_versions = filter_billable_versions(versions, codes).withColumn(
        "policy_num", billing_number("policy_number")
    )
    return billable_versions.selectExpr(
        "'Policy' AS source",
        *TERM_KEY,
        "effective_premium AS amount",
        "last_updated_on AS posted_at",
        "policy_ref",
    ).union(
        transactions.selectExpr("'Billing'", *TERM_KEY, "premium", "time_stamp", "NULL")
    )


def find_unmatched_postings(
    postings: DataFrame, tolerance_minutes: int = SETTLING_MINUTES
) -> DataFrame:
    """Return the postings with no match on term and amount in the other ledger within ``tolerance_minutes``.

    Postings without a timestamp are dropped, null keys never match, and one posting may match many. Each posting is
    compared only with the previous and next posting in the other ledger, which avoids a many-to-many join.
    """
    timestamped_postings = postings.where("posted_at IS NOT NULL").selectExpr(
        "*",
        f"if({IS_POLICY_SOURCE}, posted_at, NULL) AS policy_at",
        f"if({IS_BILLING_SOURCE}, posted_at, NULL) AS billing_at",
    )
    timestamp_columns = ["policy_at", "billing_at"]
    sequenced_postings = sequence_rows(
        timestamped_postings,
        MATCH_KEY,
        ["posted_at"],
        ahead=timestamp_columns,
        behind=timestamp_columns,
    )
    tolerance = f"INTERVAL {tolerance_minutes} MINUTES"
    has_match = f"""{" AND ".join(f"{name} IS NOT NULL" for name in MATCH_KEY)} AND (
        if({IS_POLICY_SOURCE}, previous_billing_at, previous_policy_at) >= posted_at - {tolerance}
        OR if({IS_POLICY_SOURCE}, next_billing_at, next_policy_at) <= posted_at + {tolerance})"""
    return sequenced_postings.where(~F.expr(has_match).eqNullSafe(True)).select(
        *postings.columns
    )
