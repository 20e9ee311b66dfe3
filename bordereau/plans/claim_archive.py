"""Archive of claim movements, partitioned by accounting month and queryable by table name from any session."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bordereau.accounting.losses import INCURRED, PAID, filter_valid_movements
from bordereau.defaults import AS_OF, PREVIOUS_RUN
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.money import MONEY
from bordereau.functions.text import quoted
from bordereau.operators.periods import month_start
from bordereau.sources.catalog import publish_database
from bordereau.sources.description import by_column
from bordereau.sources.scratch import new_scratch_path
from bordereau.sources.store import StoredTable, get_output_table
from bordereau.sources.tables import read_codes, read_table

ARCHIVE_TABLE = "claim_movements"

QUARTER_COMPARISON_SQL = f"""
    SELECT state, cov_code,
           count(DISTINCT claim_number) FILTER (WHERE acc_month >= :start) AS claims,
           CAST(sum(if(acc_month >= :start, paid, 0)) AS {MONEY}) AS paid,
           CAST(sum(if(acc_month >= :start, incurred, 0)) AS {MONEY}) AS incurred,
           count(DISTINCT claim_number) FILTER (WHERE acc_month < :start) AS claims_year_before,
           CAST(sum(if(acc_month < :start, paid, 0)) AS {MONEY}) AS paid_year_before,
           CAST(sum(if(acc_month < :start, incurred, 0)) AS {MONEY}) AS incurred_year_before
    FROM IDENTIFIER(:archive)
    WHERE acc_month BETWEEN :start AND add_months(:start, 2)
       OR acc_month BETWEEN add_months(:start, -12) AND add_months(:start, -10)
    GROUP BY state, cov_code
"""


def archive_movements(
    claims_df: DataFrame, codes: DataFrame, cutoff_date: date, archive: StoredTable
) -> None:
    """Append valid, not yet archived movements accounted on or before ``cutoff_date``, with their signed amounts.

    Late-arriving movements still go to the partition for their accounting month, and no existing file is rewritten.
    """
    movements_df = filter_valid_movements(
        claims_df.where(f"acc_date <= DATE'{cutoff_date}'"), codes
    ).selectExpr(
        "movement_id",
        "claim_number",
        "policy_number",
        "state",
        "cov_code",
        "acc_date",
        f"coalesce({PAID}, 0) AS paid",
        f"coalesce({INCURRED}, 0) AS incurred",
    )
    if archive.exists():
        movements_df = movements_df.join(archive.read(), "movement_id", "left_anti")
    rebalanced_df = movements_df.withColumn(
        "acc_month", truncate_to_month("acc_date")
    ).hint("rebalance", "acc_month")
    archive.append(rebalanced_df, by_column("acc_month"))


def quarterly_loss_comparison(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    first_run: date = PREVIOUS_RUN,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Update the claim archive and compare the last closed quarter's losses year over year.

    If the archive does not exist in ``target``, it is first backfilled as of ``first_run``. The comparison runs as SQL
    against ``<database>.claim_movements`` and reads only the six monthly partitions it needs.
    """
    target = target or new_scratch_path(spark, "claim_archive")
    archive = get_output_table(spark, target, ARCHIVE_TABLE)
    database = publish_database(spark, target, database)
    for cutoff_date in (
        [first_run, as_of] if first_run < as_of and not archive.exists() else [as_of]
    ):
        archive_movements(
            read_table(spark, source, "claim_ledger"),
            read_codes(spark, source),
            cutoff_date,
            archive,
        )
    quarter_start = month_start(as_of, -3 - (as_of.month - 1) % 3)
    return spark.sql(
        QUARTER_COMPARISON_SQL,
        args={"archive": f"{quoted(database)}.{ARCHIVE_TABLE}", "start": quarter_start},
    )
