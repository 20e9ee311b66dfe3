"""Earned and unearned premium.

Each coverage line earns at a daily rate: its term premium divided by the term's days, rounded to six decimals.
Amounts are rounded to cents per line, so lines cannot be pre-aggregated. To keep that cheap, each version
stores its day counts for all periods in one array, lines are processed in one pass, and amounts are integers.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.accounting.vocabulary import report_coverage
from bordereau.defaults import AS_OF
from bordereau.functions.money import MONEY, divide_rounded, from_minor_units
from bordereau.functions.policy_fields import TERM_DAYS
from bordereau.functions.policy_numbers import policy_state
from bordereau.operators.ordering import MergeableAggregate, sequence_rows
from bordereau.operators.periods import (
    Period,
    array_literal_sql,
    month_start,
    period_ends,
    distinct_periods,
    build_report_ranges,
)
from bordereau.operators.skew import salted_join
from bordereau.policies.history import (
    EFFECTIVE_DATE_ORDER,
    filter_dated_versions,
    with_validity_interval,
)
from bordereau.sources.tables import read_tables

RATE_DECIMALS = 6
_RATE_UNITS_PER_CENT = 10 ** (RATE_DECIMALS - 2)

_IS_EARNING = "txn_type IS DISTINCT FROM 'Cancellation' AND policy_status IS DISTINCT FROM 'Policy Cancelled'"
EARNING_COLUMNS = (
    "policy_number",
    *EFFECTIVE_DATE_ORDER,
    "policy_status",
    "expiration_date",
    "to_date(txn_date) AS booked",
    f"nullif({TERM_DAYS}, 0) AS term_days",
    f"{_IS_EARNING} AS earns",
)

# Days earned in period `p` by a version that is effective from txn_effective_date until `stop`.
_OVERLAP_DAYS = (
    "datediff(least(stop, p.period_end), greatest(txn_effective_date, p.period_start))"
)
CATCH_UP_DAYS = f"""
    CASE WHEN txn_effective_date >= booked THEN {_OVERLAP_DAYS}
         WHEN stop <= booked THEN if(booked >= p.period_start, datediff(stop, txn_effective_date), 0)
         WHEN stop BETWEEN p.period_start AND p.period_end THEN datediff(stop, txn_effective_date)
         ELSE datediff(p.period_end, txn_effective_date) END
"""


def calculate_earned_premium(
    versions: DataFrame,
    lines: DataFrame,
    periods: Sequence[Period],
    *,
    catch_up: bool = True,
) -> DataFrame:
    """Calculate ``earned_prem`` by period, state and coverage from versions booked before each period's end.

    With ``catch_up``, as in the experience report, a backdated version earns from its effective date. Those
    days are counted again in later periods, so results are not additive across periods. Without it, a version
    earns only for the days that overlap the period.
    """
    return _calculate_earned_measures(
        versions,
        lines,
        periods,
        {"earned_prem": CATCH_UP_DAYS if catch_up else _OVERLAP_DAYS},
    )


def _calculate_earned_measures(
    versions: DataFrame,
    lines: DataFrame,
    periods: Sequence[Period],
    day_count_rules: dict[str, str],
) -> DataFrame:
    booked_versions = _filter_booked_before(versions, period_ends(periods)[-1])
    rated_lines = _join_lines_with_daily_rate(
        add_earning_days(booked_versions, periods, day_count_rules),
        lines,
        list(day_count_rules),
    )
    return aggregate_earned_cents(
        rated_lines,
        {
            measure: sum_earned_cents(measure, len(periods))
            for measure in day_count_rules
        },
        periods,
    )


def add_earning_days(
    versions: DataFrame,
    periods: Sequence[Period],
    day_count_rules: dict[str, str],
    policy_aggs: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add an array of earned days per period for each rule, plus the policy-level aggregates in ``policy_aggs``."""
    ends = period_ends(periods)
    # A version is effective until the next one booked before the period's end, so look up the successor per end date.
    known_start_columns = {
        f"start_{index}": F.expr(f"if(booked < DATE'{end}', txn_effective_date, NULL)")
        for index, end in enumerate(ends)
    }
    with_starts = versions.withColumns(known_start_columns)
    sequenced = sequence_rows(
        with_starts,
        ["policy_number"],
        EFFECTIVE_DATE_ORDER,
        ahead=list(known_start_columns),
        overall=policy_aggs,
    )

    stop_dates_sql = ", ".join(
        f"coalesce(next_start_{ends.index(end)}, expiration_date)" for _, end in periods
    )
    day_count_columns = {measure: F.expr(f"""
            zip_with({array_literal_sql(periods)}, array({stop_dates_sql}),
                     (p, stop) -> if(booked < p.period_end, if(earns, greatest({rule}, 0), 0), NULL))
        """) for measure, rule in day_count_rules.items()}
    return sequenced.withColumns(day_count_columns)


def aggregate_earned_cents(
    df: DataFrame,
    cents_aggs: dict[str, list[Column]],
    periods: Sequence[Period],
    by: str = "policy_state",
) -> DataFrame:
    """Aggregate measures by period, state or policy number, and coverage, given one sum of cents per period for each."""
    return _aggregate_by_coverage(df, cents_aggs, periods, by).select(
        "period.*", by, "coverage", *cents_aggs
    )


def calculate_unearned_premium(
    versions: DataFrame, lines: DataFrame, ends: Sequence[date]
) -> DataFrame:
    """Calculate ``unearned_prem`` at each ``period_end`` by state and coverage.

    Each policy coverage is valued using the lines of the latest known transaction that contains it, including ties.
    """
    rated_lines = _join_lines_with_daily_rate(
        add_remaining_days(_filter_booked_before(versions, max(ends)), ends),
        lines,
        ["days_left", "recency"],
    )
    return aggregate_unearned_cents(
        rated_lines, sum_earned_cents("days_left", len(ends)), ends
    )


def add_remaining_days(versions: DataFrame, ends: Sequence[date]) -> DataFrame:
    """Add each version's ``days_left`` per end date (null if not yet booked) and a ``recency`` sort key."""
    remaining_days_sql = "if(policy_status <=> 'Policy Cancelled', 0, greatest(datediff(expiration_date, period_end), 0))"
    return versions.selectExpr(
        "*",
        f"transform({array_literal_sql(ends)}, period_end -> if(booked < period_end, {remaining_days_sql}, NULL)) AS days_left",
        # Pack the effective date and transaction number (nulls first) into one bigint to allow hash aggregation.
        "shiftleft(bigint(unix_date(txn_effective_date)), 33) + coalesce(txn_number + 2147483649L, 0) AS recency",
    )


def aggregate_unearned_cents(
    df: DataFrame,
    cents_aggs: list[Column],
    ends: Sequence[date],
    by: str = "policy_state",
) -> DataFrame:
    """Compute the ``calculate_unearned_premium`` result, given one sum of a version's cents per end date."""
    indices = range(len(ends))
    latest_per_coverage = (
        df.groupBy("policy_number", "name", "recency")
        .agg(*(cents_aggs[i].alias(f"cents_{i}") for i in indices))
        .groupBy("policy_number", "name")
        .agg(
            *(
                F.expr(
                    f"max_by(cents_{i}, nvl2(cents_{i}, recency, NULL)) AS cents_{i}"
                )
                for i in indices
            )
        )
    )
    sums = {"unearned_prem": [F.sum(f"cents_{i}") for i in indices]}
    return _aggregate_by_coverage(
        latest_per_coverage, sums, ends, by
    ).withColumnRenamed("period", "period_end")


def add_daily_rate(joined_lines: DataFrame) -> DataFrame:
    """Add each line's daily rate as whole ``rate_cents`` and a remainder, ``rate_rest``, in millionths.

    Splitting the rate keeps both parts within a bigint for any premium. They have the same sign, so rounding
    gives the same result as for the combined rate.
    """
    remainder = divide_rounded(
        f"term_cents % term_days * {_RATE_UNITS_PER_CENT}", "term_days"
    )
    return joined_lines.withColumn(
        "term_cents", F.expr("bigint(annual_premium * 100)")
    ).withColumns(
        {
            "rate_cents": F.expr("coalesce(term_cents DIV term_days, 0)"),
            "rate_rest": F.zeroifnull(remainder),
        }
    )


def sum_earned_cents(days_col: str, num_periods: int) -> list[Column]:
    """Return one sum of the lines' earned cents for each day count in the array column ``days_col``."""

    def calculate_line_cents(day_count: str) -> Column:
        return F.expr(f"{day_count} * rate_cents") + divide_rounded(
            f"{day_count} * rate_rest", _RATE_UNITS_PER_CENT
        )

    return [F.sum(calculate_line_cents(f"{days_col}[{i}]")) for i in range(num_periods)]


def calculate_daily_earned_premium(
    versions: DataFrame, lines: DataFrame, period: Period
) -> DataFrame:
    """Calculate the unrounded premium earned on each day of a period, by state and coverage.

    To avoid exploding lines by day, each line emits a positive rate delta on its first day and a negative one
    after its last. A running sum of the deltas gives each day's total.
    """
    overlapping_versions = (
        with_validity_interval(
            filter_dated_versions(versions).selectExpr(*EARNING_COLUMNS)
        )
        .selectExpr(
            "*",
            f"greatest(valid_from, DATE'{period.period_start}') AS first_day",
            f"least(valid_to, DATE'{period.period_end}') AS end_day",
        )
        .where("earns AND term_days > 0 AND first_day < end_day")
    )
    deltas = (
        _join_lines_with_daily_rate(
            overlapping_versions,
            lines.where("annual_premium IS NOT NULL"),
            ["first_day", "end_day"],
        )
        .select(
            policy_state(),
            F.expr("name AS coverage"),
            F.expr(
                f"CAST(rate_cents AS decimal(19)) * {_RATE_UNITS_PER_CENT} + rate_rest AS rate"
            ),
            F.expr("stack(2, first_day, 1, end_day, -1) AS (change_day, direction)"),
        )
        .groupBy("policy_state", "coverage", "change_day")
        .agg(F.expr("sum(direction) AS lines"), F.expr("sum(direction * rate) AS rate"))
    )
    window = Window.partitionBy("policy_state", "coverage").orderBy("change_day")
    running_totals = deltas.withColumns(
        {
            "lines": F.sum("lines").over(window),
            "rate": F.sum("rate").over(window),
            "next_change": F.lead("change_day").over(window),
        }
    )
    return running_totals.where("lines > 0").select(
        F.expr(
            "explode(sequence(change_day, date_sub(next_change, 1))) AS earned_date"
        ),
        "policy_state",
        "coverage",
        "lines",
        from_minor_units("rate", RATE_DECIMALS)
        .cast(f"decimal(24,{RATE_DECIMALS})")
        .alias("earned_prem"),
    )


def _filter_booked_before(versions: DataFrame, end: date) -> DataFrame:
    return (
        filter_dated_versions(versions)
        .where(f"txn_date < DATE'{end}'")
        .selectExpr(*EARNING_COLUMNS)
    )


def _join_lines_with_daily_rate(
    versions: DataFrame, lines: DataFrame, extra_columns: list[str]
) -> DataFrame:
    """Join each line to its version's policy number and ``extra_columns``, and add its daily rate."""
    version_attributes = versions.select(
        "policy_ref", "policy_number", "term_days", *extra_columns
    )
    return add_daily_rate(
        salted_join(
            lines.select("policy_ref", "name", "annual_premium"),
            version_attributes,
            ["policy_ref"],
        )
    )


def _aggregate_by_coverage(
    df: DataFrame,
    cents_aggs: dict[str, list[Column]],
    periods: Sequence[Period | date],
    by: str,
) -> DataFrame:
    """Sum each measure for all periods in one aggregation, then explode to one row per period that has lines."""
    return (
        df.withColumn("policy_state", policy_state())
        .groupBy(by, report_coverage())
        .agg(*(F.array(*sums).alias(measure) for measure, sums in cents_aggs.items()))
        .selectExpr("*", f"posexplode({array_literal_sql(periods)}) AS (slot, period)")
        .withColumns(
            {
                measure: from_minor_units(f"{measure}[slot]", 2).cast(MONEY)
                for measure in cents_aggs
            }
        )
        .dropna(subset=list(cents_aggs))
        .select("period", by, "coverage", *cents_aggs)
    )


def earned_premium(
    spark: SparkSession, source: str, as_of: date = AS_OF, catch_up: bool = True
) -> DataFrame:
    """Report earned premium by period, state and coverage; ``catch_up`` handles backdating as in the experience report."""
    versions, lines = read_tables(spark, source, "policy_versions", "vehicle_coverages")
    return calculate_earned_premium(
        versions, lines, distinct_periods(build_report_ranges(as_of)), catch_up=catch_up
    )


def earned_premium_catch_up(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Split reported earned premium into in-period coverage and catch-up for backdated versions."""
    versions, lines = read_tables(spark, source, "policy_versions", "vehicle_coverages")
    day_count_rules = {"earned_prem": CATCH_UP_DAYS, "overlap_prem": _OVERLAP_DAYS}
    earned_measures = _calculate_earned_measures(
        versions, lines, distinct_periods(build_report_ranges(as_of)), day_count_rules
    )
    return earned_measures.selectExpr(
        "*", f"CAST(earned_prem - overlap_prem AS {MONEY}) AS catch_up_prem"
    )


def unearned_premium(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the unearned premium reserve at each month end, by state and coverage."""
    versions, lines = read_tables(spark, source, "policy_versions", "vehicle_coverages")
    return calculate_unearned_premium(
        versions, lines, period_ends(distinct_periods(build_report_ranges(as_of)))
    )


def daily_earned_premium(
    spark: SparkSession, source: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Report premium earned on each day before ``as_of``, without catch-up, so days can be summed over any period."""
    versions, lines = read_tables(spark, source, "policy_versions", "vehicle_coverages")
    return calculate_daily_earned_premium(
        versions, lines, Period(month_start(as_of, -months), as_of)
    )
