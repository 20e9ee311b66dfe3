"""Premium and policies in force."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.accounting.vocabulary import report_coverage
from bordereau.defaults import AS_OF
from bordereau.functions.money import total, totals
from bordereau.functions.policy_fields import IS_COMMITTED
from bordereau.functions.policy_numbers import policy_state
from bordereau.operators.ordering import get_latest_records
from bordereau.operators.periods import (
    array_literal_sql,
    period_ends,
    distinct_periods,
    build_report_ranges,
)
from bordereau.operators.skew import salted_join
from bordereau.sources.tables import read_tables

BOOKING_ORDER = ("txn_date", "txn_number", "policy_ref")


def is_in_force_sql(date_sql: str) -> str:
    """Return a SQL predicate for whether a policy is in force on ``date_sql``, given its last booked version."""
    return f"txn_type != 'Cancellation' AND expiration_date >= {date_sql}"


def calculate_in_force(
    versions: DataFrame, lines: DataFrame, ends: Sequence[date]
) -> DataFrame:
    """Calculate in-force term premium and policy count at each ``period_end``, by state and coverage."""
    premiums = lines.select("policy_ref", "name", "annual_premium")
    return aggregate_in_force_lines(
        salted_join(premiums, filter_in_force_versions(versions, ends), ["policy_ref"]),
        ends,
    )


def filter_in_force_versions(versions: DataFrame, ends: Sequence[date]) -> DataFrame:
    """Return versions in force at any of ``ends``, with the inclusive range ``first_end`` to ``last_day``.

    A policy is in force if its last booked version is not a cancellation and has not expired.
    """
    ends_sql = array_literal_sql(sorted(ends))
    booked_versions = versions.where(
        f"{IS_COMMITTED} AND policy_number IS NOT NULL AND txn_date < DATE'{max(ends)}'"
    )
    with_first_end = booked_versions.selectExpr(
        "policy_number",
        *BOOKING_ORDER,
        "txn_type",
        "expiration_date",
        f"array_min(filter({ends_sql}, period_end -> period_end > txn_date)) AS first_end",
    )
    # Deduplicate to at most one version per policy and period end, which bounds the window partition size.
    latest_versions = get_latest_records(
        with_first_end, ["policy_number", "first_end"], BOOKING_ORDER
    )
    superseded_at = F.lead("first_end").over(
        Window.partitionBy("policy_number").orderBy("first_end")
    )
    return (
        latest_versions.withColumn(
            "last_day", F.least("expiration_date", F.date_sub(superseded_at, 1))
        )
        .where(is_in_force_sql("first_end"))
        .select("policy_ref", policy_state(), "first_end", "last_day")
    )


def aggregate_in_force_lines(
    joined_lines: DataFrame, ends: Sequence[date], by: str = "policy_state"
) -> DataFrame:
    """Compute the ``calculate_in_force`` result from lines already joined to ``filter_in_force_versions`` output."""
    # A policy has only one version in force at a time, so the version count equals the distinct policy count.
    return (
        joined_lines.where("first_end IS NOT NULL")
        .groupBy("policy_ref", by, "first_end", "last_day", report_coverage())
        .agg(total("annual_premium").alias("inforce_prem"))
        .groupBy("first_end", "last_day", by, "coverage")
        .agg(*totals("inforce_prem"), F.expr("count(*) AS policies"))
        .withColumn("period_end", F.explode(F.expr(array_literal_sql(ends))))
        .where("period_end BETWEEN first_end AND last_day")
        .groupBy("period_end", by, "coverage")
        .agg(*totals("inforce_prem"), F.expr("sum(policies) AS inforce_policies"))
    )


def in_force_premium(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Report term premium and the number of policies in force at each month end, by state and coverage."""
    versions, lines = read_tables(spark, source, "policy_versions", "vehicle_coverages")
    return calculate_in_force(
        versions, lines, period_ends(distinct_periods(build_report_ranges(as_of)))
    )
