"""All premium and loss measures, computed from a single pass over the versions and a single join to their lines."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.accounting.earning import (
    CATCH_UP_DAYS,
    EARNING_COLUMNS,
    aggregate_earned_cents,
    sum_earned_cents,
    aggregate_unearned_cents,
    add_daily_rate,
    add_remaining_days,
    add_earning_days,
)
from bordereau.accounting.in_force import (
    BOOKING_ORDER,
    aggregate_in_force_lines,
    is_in_force_sql,
)
from bordereau.accounting.losses import aggregate_losses_by_period
from bordereau.accounting.written import (
    WRITTEN_PREMIUM_COLUMNS,
    filter_reportable_lines,
    subtotal_lines,
    aggregate_written_by_period,
)
from bordereau.concurrency import run_concurrently
from bordereau.functions.money import totals
from bordereau.functions.policy_fields import IS_COMMITTED, report_day
from bordereau.functions.policy_numbers import policy_state
from bordereau.operators.ordering import MergeableAggregate
from bordereau.operators.periods import Period, span
from bordereau.operators.skew import find_hot_keys, salted_join
from bordereau.policies.book import BookPart, PolicyBook
from bordereau.sources.scratch import materialize

_LINE_PREMIUM_COLUMNS = ("effective_premium", "annual_premium")
_LINE_COLUMNS = ("policy_ref", "name", *_LINE_PREMIUM_COLUMNS)


class Measures(NamedTuple):
    """One DataFrame per measure, by ``period_end`` and coverage. Measures over a period also have ``period_start``."""

    written: DataFrame
    earned: DataFrame
    losses: DataFrame
    unearned: DataFrame
    in_force: DataFrame


def build_coverage_figures(
    versions: DataFrame,
    lines: DataFrame,
    periods: Sequence[Period],
    ends: Sequence[date],
) -> DataFrame:
    """Build one row per version and line name, with its amounts for ``periods`` and its balances at ``ends``."""
    tasks = [
        partial(_build_version_facts, versions, periods, ends),
        partial(find_hot_keys, lines, ["policy_ref"]),
    ]
    facts, hot_keys = run_concurrently(lines.sparkSession, tasks)
    return _aggregate_by_version(
        salted_join(lines.select(*_LINE_COLUMNS), facts, ["policy_ref"], hot=hot_keys),
        periods,
        ends,
    )


def build_book_figures(
    book: PolicyBook, periods: Sequence[Period], ends: Sequence[date]
) -> DataFrame:
    """Compute the ``build_coverage_figures`` result for a stored book without shuffling its lines."""
    facts = _build_version_facts(book.versions, periods, ends)

    def build_part_figures(part: BookPart) -> DataFrame:
        return _aggregate_by_version(
            part.with_versions(part.lines.select(*_LINE_COLUMNS), facts), periods, ends
        )

    return book.combine(build_part_figures)


def compute_measures(
    figures: DataFrame,
    claims: DataFrame,
    codes: DataFrame,
    periods: Sequence[Period],
    ends: Sequence[date],
    per_policy: bool = False,
) -> Measures:
    """Compute the measures by state, or by policy if ``per_policy``, from materialized ``build_coverage_figures`` output.

    The measures are computed concurrently, and each reads only the columns it needs.
    """
    by, traced_sql = (
        ("policy_number", "policy_number")
        if per_policy
        else ("policy_state", "string(NULL)")
    )
    keyed_figures = figures.select(
        "*", policy_state(), F.expr(f"{traced_sql} AS traced")
    )
    reportable_figures = figures.where("report_day IS NOT NULL")
    earned_cents = [F.expr(f"sum(earned_{i})") for i in range(len(periods))]
    unearned_cents = [F.expr(f"sum(unearned_{i})") for i in range(len(ends))]
    measure_builders = (
        lambda: aggregate_written_by_period(
            subtotal_lines(keyed_figures, codes), periods, by
        ),
        lambda: aggregate_earned_cents(
            keyed_figures, {"earned_prem": earned_cents}, periods, by
        ),
        lambda: aggregate_losses_by_period(
            claims,
            codes,
            periods,
            filter_reportable_lines(reportable_figures, codes),
            per_policy,
        ),
        lambda: aggregate_unearned_cents(keyed_figures, unearned_cents, ends, by),
        lambda: aggregate_in_force_lines(keyed_figures, ends, by),
    )
    return Measures(
        *run_concurrently(
            keyed_figures.sparkSession,
            [lambda build=build: materialize(build()) for build in measure_builders],
        )
    )


def _aggregate_by_version(
    joined_lines: DataFrame, periods: Sequence[Period], ends: Sequence[date]
) -> DataFrame:
    return (
        add_daily_rate(joined_lines)
        .groupBy(
            *(
                name
                for name in joined_lines.columns
                if name
                not in (*_LINE_PREMIUM_COLUMNS, "term_days", "days", "days_left")
            )
        )
        .agg(
            *totals(*_LINE_PREMIUM_COLUMNS),
            *(
                cents.alias(f"earned_{i}")
                for i, cents in enumerate(sum_earned_cents("days", len(periods)))
            ),
            *(
                cents.alias(f"unearned_{i}")
                for i, cents in enumerate(sum_earned_cents("days_left", len(ends)))
            ),
        )
    )


def _build_version_facts(
    versions: DataFrame, periods: Sequence[Period], ends: Sequence[date]
) -> DataFrame:
    """Derive each committed version's inputs to the measures, with nulls where a measure does not apply.

    A single window per policy finds both when each version ends and the last version booked before each end date.
    """
    overall_period = span(periods)
    booked_versions = versions.where(
        f"{IS_COMMITTED} AND txn_date < DATE'{overall_period.period_end}'"
    ).select(
        *map(F.expr, (*EARNING_COLUMNS, *WRITTEN_PREMIUM_COLUMNS)),
        report_day(),
        "txn_type",
        F.struct(*BOOKING_ORDER).alias("booking"),
    )
    last_booking_aggs = {
        f"last_at_{end:%Y%m%d}": MergeableAggregate(
            "max", f"if(booked < DATE'{end}', booking, NULL)"
        )
        for end in ends
    }
    in_force_dates_sql = ", ".join(
        f"if(booking = {last_booking_col} AND {is_in_force_sql(f'DATE{str(end)!r}')}, DATE'{end}', NULL)"
        for last_booking_col, end in zip(last_booking_aggs, ends)
    )
    is_dated = "policy_number IS NOT NULL AND txn_effective_date IS NOT NULL"
    sequenced = add_remaining_days(
        add_earning_days(
            booked_versions, periods, {"days": CATCH_UP_DAYS}, last_booking_aggs
        ),
        ends,
    )
    return sequenced.withColumn(
        "report_day", F.when(overall_period.holds("report_day"), F.col("report_day"))
    ).selectExpr(
        "policy_ref",
        "policy_number",
        "report_day",
        "is_gross",
        "nvl2(report_day, rates, NULL) AS rates",
        "term_days",
        *(
            f"if({is_dated}, {name}, NULL) AS {name}"
            for name in ("days", "days_left", "recency")
        ),
        f"nvl2(policy_number, array_min(array({in_force_dates_sql})), NULL) AS first_end",
        f"array_max(array({in_force_dates_sql})) AS last_day",
    )
