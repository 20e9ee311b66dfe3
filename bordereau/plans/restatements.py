"""Restatements of previously reported months caused by late-arriving transactions."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bordereau.accounting.vocabulary import report_coverage
from bordereau.accounting.written import get_reportable_premium, add_written_amounts
from bordereau.concurrency import run_concurrently
from bordereau.defaults import AS_OF, PREVIOUS_RUN
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.money import MONEY, total
from bordereau.operators.periods import month_start
from bordereau.sources.catalog import publish_view
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_codes, read_tables

SNAPSHOT_COMPARISON_SQL = f"""
    WITH editions AS (
        SELECT period_start, policy_state, coverage, netwritten AS earlier, NULL AS later FROM IDENTIFIER(:earlier)
        UNION ALL
        SELECT period_start, policy_state, coverage, NULL, netwritten FROM IDENTIFIER(:later)
    )
    SELECT period_start, policy_state, coverage,
           CAST(coalesce(max(earlier), 0) AS {MONEY}) AS reported,
           CAST(coalesce(max(later), 0) AS {MONEY}) AS restated,
           CAST(restated - reported AS {MONEY}) AS adjustment,
           CASE WHEN count(earlier) = 0 THEN 'new' WHEN adjustment = 0 THEN 'unchanged' ELSE 'restated' END
               AS change_kind
    FROM editions
    WHERE period_start < :first_open_month
    GROUP BY period_start, policy_state, coverage
"""


def build_written_premium_snapshot(
    versions: DataFrame, lines: DataFrame, codes: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate net written premium by month, state and coverage from versions last updated on or before ``run_date``."""
    visible_versions = versions.where(
        f"last_updated_on < DATE'{run_date + timedelta(days=1)}'"
    )
    return (
        add_written_amounts(
            get_reportable_premium(visible_versions, lines, codes).where("is_grouped")
        )
        .groupBy(
            truncate_to_month("report_day").alias("period_start"),
            "policy_state",
            report_coverage(),
        )
        .agg(total("written").alias("netwritten"))
    )


def compare_snapshots(
    spark: SparkSession, earlier_view: str, later_view: str, first_open_month: date
) -> DataFrame:
    """Compare two snapshots, given by view name, for the months that were already closed in the earlier one."""
    query_params = {
        "earlier": earlier_view,
        "later": later_view,
        "first_open_month": first_open_month,
    }
    return spark.sql(SNAPSHOT_COMPARISON_SQL, args=query_params)


def report_restatements(
    spark: SparkSession,
    source: str,
    reported_on: date = PREVIOUS_RUN,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Compare the written premium snapshot for ``as_of`` with the earlier snapshot for ``reported_on``.

    Each snapshot is a separate table, published as the view ``written_premium_<yyyymmdd>``. A snapshot that already
    exists in ``target`` is reused rather than rebuilt, since it records what was originally reported.
    """

    def publish_snapshot(run_date: date) -> str:
        name = f"written_premium_{run_date:%Y%m%d}"
        table = get_output_table(spark, target, name)
        if not table.exists():
            inputs = read_tables(spark, source, "policy_versions", "vehicle_coverages")
            table.replace(
                build_written_premium_snapshot(
                    *inputs, read_codes(spark, source), run_date
                )
            )
        publish_view(table.read(), name)
        return name

    view_names = run_concurrently(
        spark,
        [partial(publish_snapshot, day) for day in dict.fromkeys((reported_on, as_of))],
    )
    return compare_snapshots(
        spark, view_names[0], view_names[-1], month_start(reported_on)
    )
