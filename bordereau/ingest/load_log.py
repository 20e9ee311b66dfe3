"""Data freshness log with the latest delivery time of each document feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.dates import truncate_to_month, office_time_columns
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_tables


def last_load_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each feed's latest load time per month in UTC, New York and Kolkata time, to track data freshness."""
    policies, submissions = read_tables(
        spark, source, "policy_documents", "submission_documents"
    )
    log_df = (
        policies.selectExpr("container AS feed", "landed_at")
        .union(submissions.selectExpr("'submissions'", "landed_at"))
        .groupBy("feed", truncate_to_month("landed_at").alias("load_month"))
        .agg(F.expr("count(*) AS deliveries"), F.expr("max(landed_at) AS last_landed"))
        .withColumns(office_time_columns("last_landed", "last_run"))
        .drop("last_landed")
    )
    table = get_output_table(spark, target, "last_load_log")
    table.replace(log_df)
    return table.read()
