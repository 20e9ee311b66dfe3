"""Estimate loss reserves for reported claims using the chain ladder method."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.analytics.claims import loss_development_triangle
from bordereau.defaults import AS_OF
from bordereau.functions.money import MONEY
from bordereau.operators.periods import month_start


def develop_to_ultimate(triangle_df: DataFrame) -> DataFrame:
    """Project each report month's latest ``paid`` amount to ultimate using its coverage's development factors.

    Each age-to-age factor is the ratio of total paid at two consecutive ages, over the report months that have both.
    It is 1 if either total is not positive, and beyond the oldest age. A projection that overflows its type is null.
    Window partitions hold one coverage's triangle cells rather than individual claims, so they stay small.
    """
    coverage_window = Window.partitionBy("cov_code")
    age_window = coverage_window.orderBy("age").rangeBetween(0, 0)
    remaining_ages_window = coverage_window.orderBy(F.desc("age")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    cells_df = triangle_df.withColumn(
        "next_paid",
        F.lead("paid").over(
            Window.partitionBy("cov_code", "report_month").orderBy("age")
        ),
    )
    paid_sum, next_sum = (
        F.sum(F.expr(sql)).over(age_window)
        for sql in ("nvl2(next_paid, paid, NULL)", "next_paid")
    )
    factor = F.when(
        (paid_sum > 0) & (next_sum > 0), next_sum.cast("double") / paid_sum
    ).otherwise(1)
    return (
        cells_df.withColumn(
            "growth",
            F.when(
                F.col("report_month") == F.min("report_month").over(age_window), factor
            ),
        )
        .withColumn(
            "to_ultimate",
            F.product("growth").over(remaining_ages_window).try_cast("decimal(18,6)"),
        )
        .where("next_paid IS NULL")
        .selectExpr(
            *triangle_df.columns,
            "to_ultimate",
            f"try_cast(paid * to_ultimate AS {MONEY}) AS ultimate",
        )
        .selectExpr("*", f"CAST(ultimate - paid AS {MONEY}) AS unpaid")
    )


def chain_ladder_reserves(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate ultimate and unpaid losses by report month and coverage, as of the last closed month."""
    return develop_to_ultimate(
        loss_development_triangle(spark, source, month_start(as_of, -1)).drop("claims")
    )
