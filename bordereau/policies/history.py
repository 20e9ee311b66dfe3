"""Bitemporal version history of policy terms. Each version has a booking date and an effective date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF
from bordereau.functions.money import MONEY, total
from bordereau.functions.policy_fields import (
    IS_CANCELLATION,
    IS_COMMITTED,
    IS_COMMITTED_TRIMMED,
)
from bordereau.functions.text import is_not_blank
from bordereau.operators.ancestry import find_roots
from bordereau.operators.joins import union_by_name
from bordereau.operators.ordering import get_latest_records, sequence_rows
from bordereau.operators.periods import array_literal_sql, month_start, trailing_months
from bordereau.sources.tables import read_table, read_tables

TRANSACTION_ORDER = ("txn_number", "policy_ref")
EFFECTIVE_DATE_ORDER = ("txn_effective_date", *TRANSACTION_ORDER)
REINSTATEMENT_DAYS = 15


def filter_dated_versions(versions: DataFrame) -> DataFrame:
    """Keep committed versions that have a policy number and a transaction effective date."""
    return versions.where(
        f"{IS_COMMITTED} AND policy_number IS NOT NULL AND txn_effective_date IS NOT NULL"
    )


def with_validity_interval(versions: DataFrame) -> DataFrame:
    """Add ``position``, ``valid_from`` and ``valid_to``. A version is valid until the next one, or until expiration."""
    sequenced = sequence_rows(
        versions, ["policy_number"], EFFECTIVE_DATE_ORDER, ahead=["txn_effective_date"]
    )
    return sequenced.selectExpr(
        "* EXCEPT (next_txn_effective_date)",
        "txn_effective_date AS valid_from",
        "coalesce(next_txn_effective_date, expiration_date) AS valid_to",
    )


def transaction_validity_intervals(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the validity interval of each version booked by the end of the ``as_of`` month."""
    booked_versions = (
        filter_dated_versions(read_table(spark, source, "policy_versions"))
        .where(f"txn_date < DATE'{month_start(as_of, 1)}'")
        .select(
            "policy_number",
            *EFFECTIVE_DATE_ORDER,
            "txn_type",
            "txn_date",
            "expiration_date",
        )
    )
    return with_validity_interval(booked_versions).selectExpr(
        "policy_ref",
        "policy_number",
        "int(position) AS position",
        "txn_type",
        "valid_from",
        "valid_to",
        "datediff(valid_to, valid_from) AS days",
        "valid_from < to_date(txn_date) AS backdated",
    )


def month_end_policy_snapshots(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Return each policy's version at past month ends, both as known at the time and as restated by later bookings."""
    cutoffs_sql = array_literal_sql(
        month.period_start for month in trailing_months(as_of, months)
    )
    version_sql = f"struct({', '.join(EFFECTIVE_DATE_ORDER)}, txn_type, annual_premium)"
    # Versions with the same effective month and booking month qualify for the same cutoffs. Keeping only the latest
    # of each group bounds a policy's array size by the number of cutoffs, regardless of its number of versions.
    candidates = (
        filter_dated_versions(read_table(spark, source, "policy_versions"))
        .where(f"txn_effective_date < DATE'{month_start(as_of)}'")
        .groupBy(
            "policy_number",
            F.expr(
                f"array_min(filter({cutoffs_sql}, cutoff -> cutoff > txn_effective_date)) AS effective_at"
            ),
            F.expr(
                f"array_min(filter({cutoffs_sql}, cutoff -> cutoff > txn_date)) AS known_at"
            ),
        )
        .agg(F.expr(f"max({version_sql}) AS version"))
        .groupBy("policy_number")
        .agg(
            F.expr(
                "collect_list(struct(effective_at, known_at, version)) AS contenders"
            )
        )
    )
    snapshots_sql = f"""
        transform(filter({cutoffs_sql}, cutoff -> cutoff >= array_min(contenders.effective_at)), cutoff -> (
            cutoff AS cutoff,
            array_max(filter(contenders, c -> c.effective_at <= cutoff).version) AS effective,
            array_max(filter(contenders, c -> c.effective_at <= cutoff AND c.known_at <= cutoff).version) AS known))
    """
    return candidates.selectExpr(
        "policy_number", f"inline({snapshots_sql})"
    ).selectExpr(
        "cutoff",
        "policy_number",
        "effective.policy_ref AS effective_ref",
        "effective.txn_type",
        "effective.annual_premium",
        "known.policy_ref AS known_ref",
        "known.annual_premium AS known_annual_premium",
        "effective.policy_ref IS DISTINCT FROM known.policy_ref AS restated",
    )


def out_of_sequence_survivors(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest transaction in each out-of-sequence group, with the committed premium it superseded."""
    keys = ["policy_number", "oos_group"]
    oos_changes = (
        read_table(spark, source, "policy_versions")
        .dropna(subset=keys)
        .select(*keys, "policy_ref", "txn_number", "txn_status", "effective_premium")
    )
    latest_changes = get_latest_records(
        oos_changes,
        keys,
        ["txn_number", F.expr(f"({IS_COMMITTED}) IS TRUE"), "policy_ref"],
        versions=F.expr("count(*)"),
        committed_premium=total("effective_premium", IS_COMMITTED),
    )
    latest_premium_sql = f"if({IS_COMMITTED}, coalesce(effective_premium, 0), 0)"
    return latest_changes.selectExpr(
        *oos_changes.columns,
        "versions - 1 AS superseded",
        f"CAST(committed_premium - {latest_premium_sql} AS {MONEY}) AS superseded_premium",
    )


def coverage_lapse_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return each cancellation with its reinstatement date, if any, and the coverage gap in days."""
    events = (
        read_table(spark, source, "policy_versions")
        .where(
            f"{IS_COMMITTED_TRIMMED} AND ({IS_CANCELLATION} OR txn_type = 'Reinstate')"
        )
        .where("policy_number IS NOT NULL AND txn_effective_date IS NOT NULL")
        .select("policy_number", *EFFECTIVE_DATE_ORDER, "txn_type", "reason")
    )
    return (
        sequence_rows(
            events,
            ["policy_number"],
            TRANSACTION_ORDER,
            ahead=["txn_type", "txn_effective_date"],
        )
        .where(IS_CANCELLATION)
        .selectExpr(
            "policy_ref",
            "policy_number",
            "reason",
            "txn_effective_date AS cancelled_on",
            "if(next_txn_type = 'Reinstate', next_txn_effective_date, NULL) AS reinstated_on",
        )
        .withColumn("gap_days", F.datediff("reinstated_on", "cancelled_on"))
        .withColumn(
            "within_15_days", F.expr(f"(gap_days <= {REINSTATEMENT_DAYS}) IS TRUE")
        )
    )


def merge_keep_newest(spark: SparkSession, source: str) -> DataFrame:
    """Union history and current rows and deduplicate to one row per transaction, preferring the current row."""
    versions, current = read_tables(spark, source, "policy_versions", "policy_current")
    combined = union_by_name(
        versions.withColumn("origin", F.lit("versions")),
        current.withColumn("origin", F.lit("current")),
    )
    keys = ["policy_number", "txn_number"]
    return get_latest_records(
        combined.select(
            *keys,
            "origin",
            "policy_ref",
            "policy_status",
            "annual_premium",
            "last_updated_on",
        ),
        keys,
        [F.expr("origin = 'current'"), "last_updated_on", "policy_ref"],
        dropped=F.expr("count(*) - 1"),
    )


def policy_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each term through renewals and rewrites to its original term, giving its true inception and tenure."""
    terms = (
        read_table(spark, source, "policy_versions")
        .where(is_not_blank("policy_number"))
        .groupBy(F.expr("policy_number AS node"))
        .agg(
            F.expr("max(previous_policy_number) AS parent"),
            F.expr("min(effective_date) AS inception"),
        )
    )
    return find_roots(terms).selectExpr(
        "node AS policy_number",
        "root.node AS root_number",
        "depth",
        "root.inception AS original_inception",
        "root IS NULL AS circular",
    )
