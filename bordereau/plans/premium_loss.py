"""Premium and loss report: thirteen months by company, line of business, state and coverage."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.losses import (
    aggregate_losses_by_period,
    get_claim_premium_activity,
)
from bordereau.accounting.vocabulary import (
    REPORT_GRAIN,
    add_house_company_and_lob,
    add_report_labels,
)
from bordereau.accounting.written import aggregate_written_by_period
from bordereau.defaults import AS_OF, default_run_time
from bordereau.functions.dates import format_month_label, run_timestamp_columns
from bordereau.functions.money import totals
from bordereau.operators.joins import union_by_name
from bordereau.operators.periods import (
    TRAILING_MONTH_COUNT,
    Period,
    month_to_date,
    span,
    trailing_months,
)
from bordereau.operators.schema import conform_to_schema
from bordereau.sources.controls import build_money_controls
from bordereau.sources.scratch import materialize
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_codes, read_tables

PREMIUM_LOSS_TABLE = "premium_loss_report"

REPORT_LABEL_SCHEMA = """
    reporting_period string, rundate string, runtime string, company string, policy_type string,
    policy_state string, coverage string, coverage_desc string
"""
_MEASURES = ("grosswritten", "netwritten", "commission", "paid_loss", "paid_expense")
PREMIUM_LOSS_SCHEMA = (
    f"{REPORT_LABEL_SCHEMA}, {', '.join(f'{name} double' for name in _MEASURES)}"
)


def compute_premium_and_losses(
    premium_activity: DataFrame,
    claims: DataFrame,
    codes: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Aggregate written premium and losses by period from the premium activity and claims, and union the results."""
    premium_activity = materialize(premium_activity)
    return union_by_name(
        add_house_company_and_lob(
            aggregate_written_by_period(premium_activity, periods)
        ),
        aggregate_losses_by_period(
            claims, codes, periods, premium_activity
        ).withColumnRenamed("state", "policy_state"),
    )


def premium_loss_report(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    run_at: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the report table of written premium, commission, paid loss and paid expense.

    The report covers thirteen months, ending the day before ``as_of``. The table contains display
    labels; the returned DataFrame contains codes and exact decimal amounts.
    """
    versions, lines, claims = read_tables(
        spark, source, "policy_versions", "vehicle_coverages", "claim_ledger"
    )
    codes = read_codes(spark, source)
    months = [*trailing_months(as_of, TRAILING_MONTH_COUNT)[:-1], month_to_date(as_of)]
    premium_activity = get_claim_premium_activity(
        versions, lines, claims, codes, span(months)
    )
    measures = compute_premium_and_losses(premium_activity, claims, codes, months)
    report = materialize(
        measures.groupBy("period_start", *REPORT_GRAIN).agg(*totals(*_MEASURES))
    )
    display_columns = {
        "reporting_period": format_month_label("period_start"),
        "company": F.col("company_name"),
    }
    labelled = add_report_labels(report, codes).withColumns(
        display_columns | run_timestamp_columns(run_at or default_run_time(as_of))
    )
    table = get_output_table(spark, target, PREMIUM_LOSS_TABLE)
    table.replace(
        conform_to_schema(labelled, PREMIUM_LOSS_SCHEMA),
        controls=build_money_controls("netwritten"),
    )
    return report
