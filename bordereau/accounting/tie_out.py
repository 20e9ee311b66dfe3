"""Reconciliation of written premium between the transaction register and the coverage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.dates import truncate_to_month
from bordereau.functions.money import total, totals
from bordereau.functions.policy_fields import IS_COMMITTED, report_day
from bordereau.functions.policy_numbers import policy_state
from bordereau.operators.codes import filter_in_code_list
from bordereau.sources.tables import read_codes, read_tables


def register_coverage_tie_out(
    spark: SparkSession, source: str, product: str = "Personal Auto"
) -> DataFrame:
    """Split the monthly variance between register and coverage premium into amount and timing differences.

    The register reports a version's header premium in its booking month, and omits versions without fees.
    The coverage reports sum its lines in the month of the booking date or effective date, whichever is later.
    """
    versions, lines = read_tables(spark, source, "policy_versions", "vehicle_coverages")
    line_amounts = (
        filter_in_code_list(lines, read_codes(spark, source), "RATE_GROUP", "name")
        .groupBy("policy_ref")
        .agg(total("effective_premium").alias("line_amount"))
    )
    monthly_amounts = (
        versions.where(
            f"{IS_COMMITTED} AND txn_date IS NOT NULL AND txn_effective_date IS NOT NULL"
        )
        .where(F.col("product") == product)
        .select(
            "policy_ref",
            policy_state(),
            "txn_date",
            report_day(),
            F.expr(
                "if(array_size(fees.code) > 0, effective_premium, 0) AS header_amount"
            ),
        )
        .join(line_amounts, "policy_ref", "left")
        .groupBy(
            "policy_state",
            truncate_to_month("txn_date").alias("booking"),
            truncate_to_month("report_day").alias("report"),
        )
        .agg(*totals("header_amount", "line_amount"))
    )
    return (
        monthly_amounts.unpivot(
            ["policy_state", "header_amount", "line_amount"],
            None,
            "basis",
            "period_start",
        )
        .groupBy("period_start", "policy_state")
        .agg(
            total("header_amount", "basis = 'booking'").alias("register_written"),
            total("line_amount", "basis = 'report'").alias("coverage_written"),
            total("header_amount - line_amount", "basis = 'booking'").alias(
                "amount_difference"
            ),
            total("if(basis = 'booking', line_amount, -line_amount)").alias(
                "timing_difference"
            ),
        )
    )
