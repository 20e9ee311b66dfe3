"""Experience report: thirteen measures by company, line of business, state and coverage."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.fees import aggregate_fees_by_period
from bordereau.accounting.figures import (
    Measures,
    build_book_figures,
    build_coverage_figures,
    compute_measures,
)
from bordereau.accounting.vocabulary import (
    REPORT_GRAIN,
    add_house_company_and_lob,
    add_report_labels,
)
from bordereau.concurrency import run_concurrently
from bordereau.defaults import AS_OF, default_run_time
from bordereau.functions.dates import format_month_label, run_timestamp_columns
from bordereau.functions.money import MONEY, ratio_or_zero, total, totals
from bordereau.operators.joins import union_by_name
from bordereau.operators.periods import (
    MONTH,
    SCHEDULED,
    TRAILING_MONTHS,
    YEAR_TO_DATE,
    ReportRange,
    assign_ranges,
    array_literal_sql,
    month_start,
    period_ends,
    distinct_periods,
    build_report_ranges,
    get_run_period,
)
from bordereau.operators.schema import conform_to_schema
from bordereau.plans.premium_loss import REPORT_LABEL_SCHEMA
from bordereau.policies.book import PolicyBook
from bordereau.sources.controls import ControlTotals
from bordereau.sources.description import by_column
from bordereau.sources.scratch import materialize, staged
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_codes, read_tables

EXPERIENCE_TABLE = "experience_report"
BREAKDOWN_TABLE = "experience_breakdown"

RANGE_LABELS = {
    MONTH: "Current Month",
    YEAR_TO_DATE: "Year-To-Date",
    TRAILING_MONTHS: "Most Recent 13 Months",
}

_MONEY_MEASURES = "grosswritten cancelled netwritten fees commission EarnedPrem UnearnedPrem Incurred paid".split()
CONTROL_MEASURES = (
    *(name for name in _MONEY_MEASURES if name != "paid"),
    "inforce_prem",
)

EXPERIENCE_SCHEMA = f"""
    reporting_month date, date_range int, period_start date, period_end date, {REPORT_LABEL_SCHEMA},
    {", ".join(f"{name} {MONEY}" for name in _MONEY_MEASURES)},
    loss_ratio decimal(18,1), avg_commission decimal(18,1), inforce_prem {MONEY}, inforce_policies bigint,
    company_code string, lob string
"""


def experience_rows(
    spark: SparkSession,
    source: str,
    ranges: Sequence[ReportRange],
    run_at: datetime,
    book: str | None = None,
) -> DataFrame:
    """Build the labelled report rows for ``ranges``, which must include a single-month range.

    Each distinct period is computed once. Fees, unearned premium and in-force measures are reported only for
    single-month ranges and are 0 for the others. ``loss_ratio`` is paid divided by gross written premium, as a
    fraction; ``avg_commission`` is a percentage.
    """
    report = (
        _compute_measures(spark, source, ranges, book)
        .groupBy(*ReportRange._fields, *REPORT_GRAIN)
        .agg(
            *totals(
                "grosswritten",
                "netwritten",
                "earned_prem",
                "unearned_prem",
                "incurred",
                "paid",
                "inforce_prem",
            ),
            total("fees", f"date_range = {MONTH}").alias("fees"),
            F.expr("coalesce(sum(commission), 0) AS commission"),
            F.expr("coalesce(max(inforce_policies), 0) AS inforce_policies"),
            F.expr("min(fee_desc) AS fee_desc"),
        )
    )
    derived_columns = {
        "reporting_period": format_month_label("reporting_month"),
        "company": F.col("company_name"),
        "company_code": F.col("company"),
        "cancelled": F.expr("grosswritten - netwritten"),
        "EarnedPrem": F.col("earned_prem"),
        "UnearnedPrem": F.col("unearned_prem"),
        "loss_ratio": ratio_or_zero("paid", "grosswritten", 1),
        "avg_commission": ratio_or_zero("100 * commission", "netwritten", 1),
    }
    labelled = add_report_labels(report, read_codes(spark, source), "fee_desc")
    return conform_to_schema(
        labelled.withColumns(derived_columns | run_timestamp_columns(run_at)),
        EXPERIENCE_SCHEMA,
    )


def _compute_measures(
    spark: SparkSession, source: str, ranges: Sequence[ReportRange], book: str | None
) -> DataFrame:
    """Compute all measures concurrently and union them, tagged with their report ranges. Each result is small."""
    versions, lines, claims, entries, links = read_tables(
        spark,
        source,
        "policy_versions",
        "vehicle_coverages",
        "claim_ledger",
        "billing_entries",
        "billing_accounts",
    )
    periods = distinct_periods(ranges)
    month_ends = period_ends(distinct_periods(ranges, MONTH))
    codes = read_codes(spark, source)

    def compute_premium_loss_measures() -> Measures:
        if book:
            figures = build_book_figures(PolicyBook(spark, book), periods, month_ends)
        else:
            figures = build_coverage_figures(versions, lines, periods, month_ends)
        with staged(figures) as figures:
            return compute_measures(figures, claims, codes, periods, month_ends)

    (written, earned, losses, unearned, in_force), fees = run_concurrently(
        spark,
        [
            compute_premium_loss_measures,
            lambda: materialize(
                aggregate_fees_by_period(versions, entries, links, periods)
            ),
        ],
    )
    period_measures = union_by_name(
        add_house_company_and_lob(
            union_by_name(
                written, earned, fees.withColumnRenamed("fee_code", "coverage")
            )
        ),
        losses.withColumnRenamed("state", "policy_state"),
    )
    month_ranges_sql = array_literal_sql(
        report_range for report_range in ranges if report_range.date_range == MONTH
    )
    month_end_measures = add_house_company_and_lob(
        union_by_name(unearned, in_force)
    ).selectExpr(
        "* EXCEPT (period_end)",
        f"inline(filter({month_ranges_sql}, month -> month.period_end = period_end))",
    )
    return union_by_name(assign_ranges(period_measures, ranges), month_end_measures)


def _breakdown_range(run_kind: str, as_of: date) -> ReportRange:
    period = get_run_period(run_kind, as_of)
    return ReportRange(period.period_start, MONTH, *period)


def experience_report(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    open_months: int = 2,
    breakdown: str | None = None,
    run_at: datetime | None = None,
    target: str | None = None,
    book: str | None = None,
) -> DataFrame:
    """Refresh the experience report table for the month, year-to-date and trailing thirteen-month ranges.

    The partitions for the last ``open_months`` reporting months, through the month of ``as_of``, are overwritten
    together; earlier partitions are left unchanged. If ``breakdown`` is set to a run kind, the same pass also writes
    the ``experience_breakdown`` table. The months are published only if their written premium cross-foots. If ``book``
    is set to the target of ``store_policy_book``, premium is read from there, which avoids shuffling the coverage
    lines. Returns the full report.
    """
    ranges = build_report_ranges(as_of, open_months)
    breakdown_range = _breakdown_range(breakdown, as_of) if breakdown else None
    rows = experience_rows(
        spark,
        source,
        sorted({*ranges, breakdown_range} - {None}),
        run_at or default_run_time(as_of),
        book,
    )
    if breakdown_range:
        rows = materialize(rows)
        breakdown_rows = rows.where(_in_ranges_sql([breakdown_range]))
        get_output_table(spark, target, BREAKDOWN_TABLE).replace(
            breakdown_rows, controls=_build_controls([breakdown_range])
        )
    table = get_output_table(spark, target, EXPERIENCE_TABLE)
    partitioning = by_column("reporting_month")
    months = {report_range.reporting_month for report_range in ranges}
    table.replace_partitions(
        rows.where(_in_ranges_sql(ranges)),
        partitioning,
        months,
        controls=_build_controls(ranges),
    )
    return table.read()


def month_total_metric_name(month: date) -> str:
    """Return the name of the write metric that holds the net written premium of a single reporting month."""
    return f"netwritten_{month:%Y_%m}"


def _build_controls(ranges: Sequence[ReportRange]) -> ControlTotals:
    """Build controls that record monthly net written premium and check that year to date equals the sum of its months."""
    ytd_difference_sql = f"""
        CASE WHEN date_range = {YEAR_TO_DATE} THEN netwritten
             WHEN date_range = {TRAILING_MONTHS} AND year(period_start) = year(reporting_month) THEN -netwritten END
    """
    month_totals, ytd_differences = {}, {}
    for month in {report_range.reporting_month for report_range in ranges}:
        month_sum_sql = (
            f"coalesce(sum(if(reporting_month = DATE'{month}', {{}}, 0)), 0)".format
        )
        month_totals[month_total_metric_name(month)] = month_sum_sql(
            f"if(date_range = {MONTH}, netwritten, 0)"
        )
        ytd_differences[f"year_less_months_{month:%Y_%m}"] = month_sum_sql(
            ytd_difference_sql
        )
    return ControlTotals(
        month_totals | ytd_differences, dict.fromkeys(ytd_differences, 0)
    )


def _in_ranges_sql(ranges: Sequence[ReportRange]) -> str:
    return f"array_contains({array_literal_sql(ranges)}, struct({', '.join(ReportRange._fields)}))"


def experience_breakdown(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    run_kind: str = SCHEDULED,
    run_at: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the experience breakdown table with one period: the closed month, or month to date for an ad hoc run."""
    table = get_output_table(spark, target, BREAKDOWN_TABLE)
    ranges = [_breakdown_range(run_kind, as_of)]
    table.replace(
        experience_rows(spark, source, ranges, run_at or default_run_time(as_of)),
        controls=_build_controls(ranges),
    )
    return table.read()


def compute_control_totals(report: DataFrame, checked_month: date) -> DataFrame:
    """Count rows per reporting month and range, and sum the nine control measures for ``checked_month`` only."""
    is_checked = f"reporting_month = DATE'{month_start(checked_month)}'"
    label_cases = " ".join(
        f"WHEN {range_type} THEN '{label}'"
        for range_type, label in RANGE_LABELS.items()
    )
    return (
        report.groupBy("reporting_month", "reporting_period", "date_range")
        .agg(
            F.expr(f"CASE date_range {label_cases} END AS range_label"),
            F.expr("count(*) AS row_count"),
            F.expr(f"{is_checked} AS checked"),
            *(
                F.when(F.expr(is_checked), total(name)).alias(name)
                for name in CONTROL_MEASURES
            ),
        )
        .orderBy("reporting_month", "date_range")
    )


def experience_control_totals(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    checked_month: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return row counts and monetary totals of the experience report table, for reconciliation against an extract.

    The totals cover ``checked_month``, which defaults to the month just closed. The report is built first
    if it does not exist in ``target``.
    """
    table = get_output_table(spark, target, EXPERIENCE_TABLE)
    report = (
        table.read()
        if table.exists()
        else experience_report(spark, source, as_of, target=target)
    )
    return compute_control_totals(report, checked_month or month_start(as_of, -1))
