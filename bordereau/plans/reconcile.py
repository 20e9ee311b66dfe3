"""Policy-to-billing reconciliation job and its two mismatch tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently
from bordereau.defaults import RUN_AT
from bordereau.operators.joins import union_by_name
from bordereau.operators.skew import HotKeys, find_hot_keys_by_size, salted_join
from bordereau.reconciliation.ledgers import (
    LEDGER_TABLES,
    SETTLING_MINUTES,
    TERM_KEY,
    normalize_billing_transactions,
    normalize_policy_versions,
    filter_settled_records,
    resolve_term_policy_numbers,
)
from bordereau.reconciliation.matching import find_unmatched_rows
from bordereau.reconciliation.variance import (
    with_reportable_flag,
    compute_policy_variances,
)
from bordereau.sources.controls import build_money_controls
from bordereau.sources.scratch import materialize, materialize_sized, new_scratch_path
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_codes, read_tables

MISMATCH_TABLES = {"Policy": "only_in_policy", "Billing": "only_in_billing"}


def reconcile_policy_billing(
    spark: SparkSession,
    source: str,
    run_at: datetime = RUN_AT,
    settling_minutes: int = SETTLING_MINUTES,
    exceptions: Sequence[str] | None = None,
    min_variance: float = 1,
    target: str | None = None,
) -> DataFrame:
    """Reconcile the policy ledger against billing row by row, then classify and write the unmatched rows.

    Rows from the last ``settling_minutes`` are ignored, since they may not have reached the other system yet. Only
    policies whose totals differ by at least ``min_variance`` are compared, excluding ``exceptions`` (by default,
    the configured exception list). Overwrites the ``only_in_policy`` and ``only_in_billing`` tables.
    """
    versions, transactions, terms = read_tables(spark, source, *LEDGER_TABLES)
    codes = read_codes(spark, source)
    settled_versions, settled_transactions = filter_settled_records(
        versions, transactions, codes, run_at, settling_minutes
    )
    term_lookup = materialize(
        resolve_term_policy_numbers(terms, versions).drop("resolved_by")
    )
    variances = with_reportable_flag(
        compute_policy_variances(settled_versions, settled_transactions, term_lookup),
        codes,
        exceptions,
    )
    has_variance = F.col("reportable") & (F.abs("variance") >= min_variance)
    summary = materialize_sized(_collapse_matching_policies(variances, has_variance))
    row_counts = summary.selectExpr(
        "coalesce(sum(policy_rows), 0)", "coalesce(sum(billing_rows), 0)"
    ).first()
    mismatches = _find_unmatched_rows(
        settled_versions,
        settled_transactions,
        term_lookup,
        summary.where("policy_number IS NOT NULL"),
    )

    target = target or new_scratch_path(spark, "reconciliation")

    def write_mismatches(side: str, row_count: int) -> None:
        table = get_output_table(spark, target, MISMATCH_TABLES[side])
        table.replace(
            _format_mismatch_rows(mismatches, side, row_count),
            controls=build_money_controls("WrittenPremium"),
        )

    run_concurrently(
        spark,
        [partial(write_mismatches, *args) for args in zip(MISMATCH_TABLES, row_counts)],
    )
    return mismatches.select(
        "source",
        "policy_number",
        "amount",
        "occurrence",
        "transaction_date",
        "effective_date",
        "variance",
        "variance_bucket",
        "category",
    )


def _collapse_matching_policies(
    variances: DataFrame, has_variance: Column
) -> DataFrame:
    """Keep policies with a variance, and sum the row counts of the rest into one row with a null ``policy_number``."""
    count_columns = ("policy_rows", "billing_rows")
    return variances.groupBy(
        F.when(has_variance, F.col("policy_number")).alias("policy_number")
    ).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        *(
            F.max(name).alias(name)
            for name in variances.drop(
                "policy_number", "reportable", *count_columns
            ).columns
        ),
    )


def _find_unmatched_rows(
    versions: DataFrame,
    transactions: DataFrame,
    term_lookup: DataFrame,
    flagged_policies: DataFrame,
) -> DataFrame:
    """Return the unmatched rows of ``flagged_policies``. Few policies are flagged, so most rows are never sorted."""
    terms = term_lookup.join(flagged_policies, "policy_number")
    hot_policies = find_hot_keys_by_size(
        flagged_policies, ["policy_number"], "policy_rows + billing_rows"
    )
    hot_terms = (
        find_hot_keys_by_size(terms, TERM_KEY, "billing_rows")
        if hot_policies
        else HotKeys()
    )
    tie_breakers = ("term_premium", "fees_and_taxes")
    comparison_columns = (
        "source",
        "effective_date",
        "transaction_date",
        "amount",
        *tie_breakers,
    )
    policy_entries = normalize_policy_versions(versions).select(
        "policy_number", *comparison_columns
    )
    billing_entries = normalize_billing_transactions(transactions).select(
        "policy_num", *comparison_columns
    )
    ledger = union_by_name(
        salted_join(
            policy_entries, flagged_policies, ["policy_number"], hot=hot_policies
        ),
        salted_join(billing_entries, terms, TERM_KEY, hot=hot_terms).drop("policy_num"),
    )
    return materialize(
        find_unmatched_rows(materialize_sized(ledger), tie_breakers, hot_policies)
    )


def _format_mismatch_rows(
    mismatches: DataFrame, side: str, row_count: int
) -> DataFrame:
    """Project one side's mismatches to its 19-column output schema. Row counts are bigint to avoid int overflow."""
    return (
        mismatches.where(F.col("source") == side)
        .selectExpr(
            "policy_number AS PolicyNumber",
            "effective_date AS EffectiveDate",
            "to_date(transaction_date) AS TransactionDate",
            "double(amount) AS WrittenPremium",
            "double(term_premium) AS AnnualPremium",
            "double(fees_and_taxes) AS feesntaxes",
            "occurrence",
            "source AS Source",
            "double(policy_total) AS PolicyTotalPremium",
            "double(billing_total) AS BillingTotalPremium",
            "double(variance) AS Variance",
            "double(abs(variance)) AS AbsVariance",
            "variance_bucket AS VarianceBucket",
            f"{side.lower()}_rows AS {side.lower()}_cnt",
            f"{row_count}L AS Total{side}Rows",
            "int(is_reversal) AS IsReversal",
            "int(is_duplicate) AS IsDuplicate",
            "int(is_zero_reversal) AS IsZeroReversal",
            "category AS ReconciliationCategory",
        )
        .orderBy("PolicyNumber", "WrittenPremium", "occurrence")
    )
