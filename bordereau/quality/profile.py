"""Column profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.text import quoted
from bordereau.operators.joins import union_by_name
from bordereau.sources.tables import read_table

# Column name -> regular expression that valid values must fully match.
VEHICLE_DOMAINS = {
    "status": "Valid|Active|Invalid",
    "is_newly_added": "[01]",
    "is_deleted": "[01]",
    "is_non_owner": "[01]",
    "coll_deductible": "NoCov|[0-9]+",
    "otc_deductible": "NoCov|[0-9]+",
}


def profile_columns(df: DataFrame, domains: Mapping[str, str]) -> DataFrame:
    """Profile each column as a string: nulls, blanks, exact distinct count, min/max and out-of-domain values.

    A single scan computes value frequencies; all other metrics are evaluated once per distinct value.
    """
    values_sql = ", ".join(f"string({quoted(name)})" for name in df.columns)
    frequencies = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (column_index, value)")
        .groupBy("column_index", "value")
        .agg(F.expr("count(*) AS copies"))
    )
    zero_counts = df.sparkSession.range(len(df.columns)).selectExpr(
        "int(id) AS column_index", "0L AS copies"
    )
    invalid_count = F.lit(None).cast("bigint")
    for name, pattern in domains.items():
        mismatch_count = F.when(
            ~F.col("value").rlike(rf"\A(?:{pattern})\z"), F.col("copies")
        ).otherwise(0)
        invalid_count = F.when(
            F.col("column_index") == df.columns.index(name), mismatch_count
        ).otherwise(invalid_count)
    return (
        union_by_name(frequencies, zero_counts)
        .groupBy(F.get(F.lit(df.columns), "column_index").alias("column_name"))
        .agg(
            F.expr("sum(copies) AS total_rows"),
            F.expr("sum(if(value IS NULL, copies, 0)) AS null_rows"),
            F.expr("sum(if(trim(value) = '', copies, 0)) AS blank_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.sum(invalid_count).alias("invalid_rows"),
        )
    )


def profile_vehicle_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the vehicles table for nulls, blanks, min/max and out-of-domain values."""
    return profile_columns(read_table(spark, source, "vehicles"), VEHICLE_DOMAINS)
