"""Loss development and claim severity analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.accounting.losses import (
    GROSS_PAYMENTS,
    INCURRED,
    PAID,
    filter_valid_movements,
)
from bordereau.defaults import AS_OF
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.money import total, totals
from bordereau.operators.periods import month_start
from bordereau.sources.tables import read_codes, read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.0001


def _read_claim_movements(spark: SparkSession, source: str) -> DataFrame:
    ledger_df = read_table(spark, source, "claim_ledger").where(
        "claim_number IS NOT NULL"
    )
    return filter_valid_movements(ledger_df, read_codes(spark, source))


def loss_development_triangle(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute cumulative paid and incurred losses by report month, coverage and development age.

    The report month is the month a claim was first booked, and the age is the number of months since then.
    """
    monthly_df = (
        _read_claim_movements(spark, source)
        .where(f"acc_date < DATE'{month_start(as_of, 1)}'")
        .groupBy(
            "claim_number", "cov_code", truncate_to_month("acc_date").alias("month")
        )
        .agg(total(PAID).alias("paid"), total(INCURRED).alias("incurred"))
    )
    # After aggregation a claim has one row per coverage and month, which bounds the window partition size.
    first_month_columns = {
        "report_month": F.min("month").over(Window.partitionBy("claim_number")),
        "coverage_month": F.min("month").over(
            Window.partitionBy("claim_number", "cov_code")
        ),
    }
    max_age = f"int(months_between(DATE'{month_start(as_of)}', report_month))"
    is_within_age = "month <= add_months(report_month, age)"
    return (
        monthly_df.withColumns(first_month_columns)
        .groupBy("report_month", "cov_code", "month")
        .agg(
            F.expr("count_if(month = coverage_month) AS claims"),
            *totals("paid", "incurred"),
        )
        .selectExpr("*", f"explode(sequence(0, {max_age})) AS age")
        .groupBy("report_month", "cov_code", "age")
        .agg(
            F.expr(f"sum(if({is_within_age}, claims, 0)) AS claims"),
            total("paid", is_within_age).alias("paid"),
            total("incurred", is_within_age).alias("incurred"),
        )
    )


def approx_claim_size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail paid claim sizes by state and coverage using bounded-size, mergeable sketches."""
    quantiles = F.percentile_approx(
        "size", list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    return (
        _read_claim_movements(spark, source)
        .where(f"{GROSS_PAYMENTS} IS NOT NULL")
        .groupBy("claim_number", "state", "cov_code")
        .agg(total(GROSS_PAYMENTS).alias("size"))
        .where("size > 0")
        .groupBy("state", "cov_code")
        .agg(
            F.expr("count(*) AS claims"),
            F.expr("max(size) AS largest"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
