"""Reporting periods.

Periods are job parameters, so they are embedded in the query plan as an array literal. Any number of periods,
overlapping or not, can be processed in a single pass over the data without a join.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEDULED, ADHOC = "scheduled", "adhoc"
MONTH, YEAR_TO_DATE, TRAILING_MONTHS = 1, 2, 3
TRAILING_MONTH_COUNT = 13


class Period(NamedTuple):
    """A date range from ``period_start`` (inclusive) to ``period_end`` (exclusive)."""

    period_start: date
    period_end: date

    def holds(self, date_col: str) -> Column:
        return F.expr(
            f"{date_col} >= DATE'{self.period_start}' AND {date_col} < DATE'{self.period_end}'"
        )


class ReportRange(NamedTuple):
    """One period of a monthly report, tagged with its reporting month and range type."""

    reporting_month: date
    date_range: int
    period_start: date
    period_end: date


def month_start(day: date, month_offset: int = 0) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def calendar_month(day: date, month_offset: int = 0) -> Period:
    return Period(month_start(day, month_offset), month_start(day, month_offset + 1))


def month_to_date(as_of: date) -> Period:
    """Return the period from the start of the month up to, but excluding, ``as_of``."""
    return Period(month_start(as_of), as_of)


def year_to_month_end(day: date) -> Period:
    return Period(date(day.year, 1, 1), month_start(day, 1))


def trailing_months(day: date, num_months: int) -> list[Period]:
    """Return ``num_months`` calendar months ending with the month of ``day``, oldest first."""
    if num_months < 1:
        raise ValueError("at least one month is needed")
    return [calendar_month(day, offset) for offset in range(1 - num_months, 1)]


def get_run_period(run_kind: str, as_of: date) -> Period:
    """Return the previous calendar month for a scheduled run, or the month to date for an ad hoc run."""
    periods = {SCHEDULED: calendar_month(as_of, -1), ADHOC: month_to_date(as_of)}
    if run_kind not in periods:
        raise ValueError(f"run_kind must be one of {sorted(periods)}, not {run_kind!r}")
    return periods[run_kind]


def build_report_ranges(as_of: date, open_months: int = 2) -> list[ReportRange]:
    """Build the month, year-to-date and trailing-month ranges for each month still open to corrections."""
    ranges = []
    for month in trailing_months(as_of, open_months):
        reporting_month = month.period_start
        ranges.append(ReportRange(reporting_month, MONTH, *month))
        ranges.append(
            ReportRange(
                reporting_month, YEAR_TO_DATE, *year_to_month_end(reporting_month)
            )
        )
        for trailing_month in trailing_months(reporting_month, TRAILING_MONTH_COUNT):
            ranges.append(
                ReportRange(reporting_month, TRAILING_MONTHS, *trailing_month)
            )
    return ranges


def distinct_periods(
    ranges: Iterable[ReportRange], date_range: int | None = None
) -> list[Period]:
    """Return the sorted distinct periods in ``ranges``, optionally filtered to one ``date_range`` type."""
    matching_ranges = (r for r in ranges if date_range in (None, r.date_range))
    return sorted({Period(r.period_start, r.period_end) for r in matching_ranges})


def period_ends(periods: Iterable[Period]) -> list[date]:
    return sorted({period.period_end for period in periods})


def span(periods: Sequence[Period]) -> Period:
    """Return the shortest period that covers all of ``periods``."""
    return Period(
        min(p.period_start for p in periods), max(p.period_end for p in periods)
    )


def array_literal_sql(items: Iterable[date | Period | ReportRange]) -> str:
    """Build a SQL array literal of dates, or of structs with the fields of the given named tuples."""

    def to_sql_literal(item) -> str:
        if isinstance(item, tuple):
            fields = (
                f"'{name}', {to_sql_literal(value)}"
                for name, value in item._asdict().items()
            )
            return f"named_struct({', '.join(fields)})"
        return f"DATE'{item}'" if isinstance(item, date) else str(int(item))

    return f"array({', '.join(map(to_sql_literal, items))})"


def assign_periods(
    df: DataFrame, date_col: str, periods: Sequence[Period]
) -> DataFrame:
    """Explode each row into one row per period containing ``date_col``, adding ``period_start`` and ``period_end``."""
    matching_periods_expr = f"filter({array_literal_sql(periods)}, p -> {date_col} >= p.period_start AND {date_col} < p.period_end)"
    return df.where(span(periods).holds(date_col)).selectExpr(
        "*", f"inline({matching_periods_expr})"
    )


def assign_ranges(metrics_df: DataFrame, ranges: Sequence[ReportRange]) -> DataFrame:
    """Explode each period's metrics into one row per ``reporting_month`` and ``date_range`` that uses the period."""
    same_period = "r.period_start = period_start AND r.period_end = period_end"
    exploded_df = metrics_df.selectExpr(
        "*",
        f"explode(filter({array_literal_sql(ranges)}, r -> {same_period})) AS shown",
    )
    return exploded_df.select(
        "shown.reporting_month", "shown.date_range", *metrics_df.columns
    )
