"""Written premium and commission."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.vocabulary import report_coverage
from bordereau.defaults import AS_OF
from bordereau.functions.money import MONEY, array_sum, ratio_or_zero, total
from bordereau.functions.policy_fields import IS_COMMITTED, report_day
from bordereau.functions.policy_numbers import policy_state
from bordereau.operators.codes import decode
from bordereau.operators.joins import distinct_keys_with_flag
from bordereau.operators.periods import (
    Period,
    assign_periods,
    assign_ranges,
    distinct_periods,
    build_report_ranges,
    span,
)
from bordereau.operators.skew import salted_join
from bordereau.sources.tables import read_codes, read_tables

_NEW_BUSINESS_RATES = "array_distinct(filter(commission_rates, r -> r.value > 0 AND r.transaction_type = 'NEW'))"
WRITTEN_PREMIUM_COLUMNS = (
    "txn_type != 'Cancellation' AS is_gross",
    f"sort_array(coalesce({_NEW_BUSINESS_RATES}, array())) AS rates",
)


def get_reportable_premium(
    versions: DataFrame,
    lines: DataFrame,
    codes: DataFrame,
    period: Period | None = None,
    *,
    traced: DataFrame | None = None,
) -> DataFrame:
    """Return reportable line premium, subtotalled by report day, state, line name and rates.

    A line is reportable if its name is in a rate group or matches the commission type of one of its version's rates.
    Policies in ``traced`` are subtotalled separately by ``policy_number``, which is null for all other policies.
    """
    reportable_versions = get_reportable_versions(versions, period, traced)
    joined_lines = salted_join(
        lines.select("policy_ref", "name", "effective_premium"),
        reportable_versions,
        ["policy_ref"],
    )
    return subtotal_lines(joined_lines, codes)


def get_reportable_versions(
    versions: DataFrame, period: Period | None, traced: DataFrame | None = None
) -> DataFrame:
    """Return versions reported in ``period`` (at any time if None), with the grouping columns for their lines."""
    is_reportable = "txn_date IS NOT NULL AND txn_effective_date IS NOT NULL"
    if period:
        start, end = (f"DATE'{day}'" for day in period)
        # Equivalent to filtering on the later of the two dates, but allows predicate pushdown to the file scan.
        is_reportable = f"""txn_date < {end} AND txn_effective_date < {end}
                          AND (txn_date >= {start} OR txn_effective_date >= {start})"""
    reportable_versions = versions.where(f"{IS_COMMITTED} AND {is_reportable}").select(
        "policy_ref",
        "policy_number",
        policy_state(),
        report_day(),
        *map(F.expr, WRITTEN_PREMIUM_COLUMNS),
    )
    if traced is None:
        reportable_versions = reportable_versions.withColumn("is_traced", F.lit(False))
    else:
        traced_policies = distinct_keys_with_flag(
            traced, ["policy_number"], "is_traced"
        )
        reportable_versions = salted_join(
            reportable_versions, traced_policies, ["policy_number"], "left"
        )
    return reportable_versions.selectExpr(
        "* EXCEPT (policy_number, is_traced)",
        "if(is_traced, policy_number, NULL) AS traced",
    )


def subtotal_lines(joined_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute the ``get_reportable_premium`` result from lines already joined to ``get_reportable_versions`` output."""
    # Versions share only a few rate cards, so pre-aggregate and apply all rate logic to the subtotals.
    group_keys = (
        F.expr("traced AS policy_number"),
        "policy_state",
        "report_day",
        "is_gross",
        "rates",
        "name",
    )
    subtotals = (
        joined_lines.where("report_day IS NOT NULL")
        .groupBy(*group_keys)
        .agg(total("effective_premium").alias("premium"))
    )
    return filter_reportable_lines(subtotals, codes)


def filter_reportable_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Return reportable lines with their ``rate_group``. The input must include each version's ``rates``."""
    with_rate_group = decode(
        lines, codes, "RATE_GROUP", "name", rate_group="maps_to", is_grouped="true"
    )
    return with_rate_group.where(
        "is_grouped OR array_contains(rates.commission_type, name)"
    )


def add_written_amounts(reportable_premium: DataFrame) -> DataFrame:
    """Add the ``written`` amount and commission ``percent`` to ``get_reportable_premium`` output.

    A line in a rate group is written once per rate of that group, so two rates double it; the duplicate key
    audit lists such versions. A rate whose commission type is the line's own name only adds commission.
    """
    return reportable_premium.selectExpr(
        "*",
        "filter(rates, r -> r.commission_type = rate_group).value AS group_rates",
        "filter(rates, r -> r.commission_type = name).value AS own_rates",
    ).select(
        "*",
        F.expr(
            "if(is_grouped, premium * greatest(array_size(group_rates), 1), 0) AS written"
        ),
        F.zeroifnull(array_sum("group_rates || own_rates")).alias("percent"),
    )


def aggregate_written_by_period(
    reportable_premium: DataFrame, periods: Sequence[Period], by: str = "policy_state"
) -> DataFrame:
    """Aggregate gross and net written premium and unrounded commission by period, state or policy, and coverage."""
    return (
        assign_periods(add_written_amounts(reportable_premium), "report_day", periods)
        .groupBy(*Period._fields, by, report_coverage())
        .agg(
            total("written", "is_gross").alias("grosswritten"),
            total("written").alias("netwritten"),
            F.expr("sum(premium * percent) / 100 AS commission"),
        )
    )


def written_premium_by_range(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Report gross, cancelled and net written premium and commission for month, year to date and trailing months."""
    versions, lines = read_tables(spark, source, "policy_versions", "vehicle_coverages")
    ranges = build_report_ranges(as_of)
    periods = distinct_periods(ranges)
    reportable_premium = get_reportable_premium(
        versions, lines, read_codes(spark, source), span(periods)
    )
    return assign_ranges(
        aggregate_written_by_period(reportable_premium, periods), ranges
    ).select(
        "reporting_month",
        "date_range",
        "period_start",
        "policy_state",
        "coverage",
        "grosswritten",
        F.expr(f"CAST(grosswritten - netwritten AS {MONEY}) AS cancelled"),
        "netwritten",
        F.expr(f"CAST(commission AS {MONEY}) AS commission"),
        ratio_or_zero("100 * commission", "netwritten", 1).alias("avg_commission"),
    )
