"""Monthly production report per agency, in which closed months are immutable."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF, PREVIOUS_RUN
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.money import total
from bordereau.functions.policy_fields import IS_COMMITTED
from bordereau.operators.periods import span, trailing_months
from bordereau.sources.description import by_column
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_table


def production_as_of(versions_df: DataFrame, run_date: date) -> DataFrame:
    """Aggregate transaction counts and written premium by booking month, agency and product, as of ``run_date``."""
    return (
        versions_df.where(f"{IS_COMMITTED} AND txn_date IS NOT NULL")
        .where(f"last_updated_on < DATE'{run_date + timedelta(days=1)}'")
        .groupBy(
            truncate_to_month("txn_date").alias("period_start"),
            "agency_code",
            "product",
        )
        .agg(
            F.expr("count(*) AS transactions"),
            total("effective_premium").alias("written_premium"),
        )
        .withColumn("run_date", F.lit(run_date))
    )


def refresh_report_periods(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    open_months: int = 2,
    first_run: date = PREVIOUS_RUN,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the production report's partitions for open months, leaving closed months unchanged.

    If the report does not exist in ``target``, all months are first backfilled as of ``first_run`` or ``as_of``,
    whichever is earlier. A month stays open until a run after month end has reported it, so missed runs leave
    no gaps.
    """
    versions_df = read_table(spark, source, "policy_versions")
    table = get_output_table(spark, target, "agency_production")
    partitioning = by_column("period_start")
    if not table.exists():
        table.replace(
            production_as_of(versions_df, min(first_run, as_of)), partitioning
        )
    last_run = table.read().agg(F.max("run_date")).first()[0] or min(first_run, as_of)
    pending_month_count = (
        12 * (as_of.year - last_run.year) + as_of.month - last_run.month + 1
    )
    months = trailing_months(as_of, max(open_months, pending_month_count))
    refreshed_df = production_as_of(
        versions_df.where(span(months).holds("txn_date")), as_of
    )
    table.replace_partitions(
        refreshed_df, partitioning, [month.period_start for month in months]
    )
    return table.read()
