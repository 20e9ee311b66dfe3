"""Per-policy premium totals and variance between the policy and billing ledgers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import RUN_AT
from bordereau.functions.money import MONEY, total
from bordereau.operators.codes import decode
from bordereau.operators.joins import union_by_name
from bordereau.reconciliation.ledgers import (
    IS_BILLING_SOURCE,
    IS_POLICY_SOURCE,
    LEDGER_TABLES,
    SETTLING_MINUTES,
    TERM_KEY,
    filter_settled_records,
    resolve_term_policy_numbers,
)
from bordereau.sources.tables import read_codes, read_tables

VARIANCE_EXPR = f"CAST(policy_total - billing_total AS {MONEY}) AS variance"

_VARIANCE_BUCKET_EXPR = """
    CASE WHEN variance = 0 THEN 'No Variance'
         WHEN abs(variance) < 10 THEN 'Low'
         WHEN abs(variance) < 100 THEN 'Medium'
         ELSE 'High' END AS variance_bucket
"""


def build_source_aggregates(row_count_expr: str = "1L") -> list[Column]:
    """Build aggregates for each ledger's row count and total ``amount``. Each row counts as ``row_count_expr`` rows."""
    return [
        F.expr(f"sum(if({IS_POLICY_SOURCE}, {row_count_expr}, 0)) AS policy_rows"),
        F.expr(f"sum(if({IS_BILLING_SOURCE}, {row_count_expr}, 0)) AS billing_rows"),
        total("amount", IS_POLICY_SOURCE).alias("policy_total"),
        total("amount", IS_BILLING_SOURCE).alias("billing_total"),
    ]


def compute_policy_variances(
    versions: DataFrame, transactions: DataFrame, term_policy_numbers: DataFrame
) -> DataFrame:
    """Compute row counts, totals, variance and variance bucket per policy number, including the null group."""
    billing_term_totals = (
        transactions.groupBy(*TERM_KEY)
        .agg(F.expr("count(*) AS row_count"), total("premium").alias("amount"))
        .join(term_policy_numbers, TERM_KEY, "left")
    )
    combined_ledgers = union_by_name(
        versions.selectExpr(
            "'Policy' AS source",
            "policy_number",
            "1L AS row_count",
            "effective_premium AS amount",
        ),
        billing_term_totals.selectExpr(
            "'Billing' AS source", "policy_number", "row_count", "amount"
        ),
    )
    policy_totals = combined_ledgers.groupBy("policy_number").agg(
        *build_source_aggregates("row_count")
    )
    return policy_totals.selectExpr("*", VARIANCE_EXPR).selectExpr(
        "*", _VARIANCE_BUCKET_EXPR
    )


def with_reportable_flag(
    variances: DataFrame,
    codes: DataFrame,
    excluded_numbers: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``reportable``, true when the policy number is not null and not in ``excluded_numbers``.

    ``excluded_numbers`` defaults to the ``RECON_EXCEPTION`` code list.
    """
    if excluded_numbers is None:
        flagged = decode(
            variances, codes, "RECON_EXCEPTION", "policy_number", excepted="true"
        )
    else:
        flagged = variances.withColumn(
            "excepted", F.col("policy_number").isin(list(excluded_numbers))
        )
    return flagged.selectExpr(
        "* EXCEPT (excepted)",
        "policy_number IS NOT NULL AND excepted IS NOT TRUE AS reportable",
    )


def _load_flagged_variances(
    spark: SparkSession, source: str, run_at: datetime, settling_minutes: int
) -> DataFrame:
    versions, transactions, terms = read_tables(spark, source, *LEDGER_TABLES)
    codes = read_codes(spark, source)
    settled_versions, settled_transactions = filter_settled_records(
        versions, transactions, codes, run_at, settling_minutes
    )
    return with_reportable_flag(
        compute_policy_variances(
            settled_versions,
            settled_transactions,
            resolve_term_policy_numbers(terms, versions),
        ),
        codes,
    )


def premium_variance_by_policy(
    spark: SparkSession,
    source: str,
    run_at: datetime = RUN_AT,
    settling_minutes: int = SETTLING_MINUTES,
) -> DataFrame:
    """Return each reportable policy's written premium in both ledgers, with the variance and variance bucket."""
    return (
        _load_flagged_variances(spark, source, run_at, settling_minutes)
        .where("reportable")
        .drop("reportable")
    )


def reconciliation_summary(
    spark: SparkSession,
    source: str,
    run_at: datetime = RUN_AT,
    settling_minutes: int = SETTLING_MINUTES,
) -> DataFrame:
    """Return one row of metrics: row counts, policies per variance bucket, unbilled policies and last posting time."""
    versions, transactions = read_tables(
        spark, source, "policy_versions", "billing_transactions"
    )
    metric_conditions = {
        "mismatched": "variance != 0",
        "no_variance": "variance = 0",
        "low": "variance_bucket = 'Low'",
        "medium": "variance_bucket = 'Medium'",
        "high": "variance_bucket = 'High'",
        "zero_billed": "billing_total = 0",
    }
    row_count_columns = (
        "version_rows",
        "transaction_rows",
        "policy_rows",
        "billing_rows",
    )
    return union_by_name(
        _load_flagged_variances(spark, source, run_at, settling_minutes),
        versions.selectExpr("1L AS version_rows"),
        transactions.selectExpr("1L AS transaction_rows", "time_stamp"),
    ).selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in row_count_columns),
        *(
            f"count_if(reportable AND {condition}) AS {name}"
            for name, condition in metric_conditions.items()
        ),
        "max(time_stamp) AS latest_billing_time",
    )
