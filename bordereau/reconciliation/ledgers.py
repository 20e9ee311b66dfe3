"""Policy and billing ledgers normalized to a common policy number for reconciliation.

Billing identifies a term by base number and effective date, while the policy system uses the full policy number.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import RUN_AT
from bordereau.functions.dates import utc_literal
from bordereau.functions.money import MONEY, array_sum
from bordereau.functions.policy_fields import IS_COMMITTED
from bordereau.functions.policy_numbers import billing_number
from bordereau.operators.codes import decode, filter_not_in_code_list
from bordereau.operators.joins import union_by_name
from bordereau.operators.skew import salted_join
from bordereau.sources.schemas import BILLING_FEE_COLUMNS
from bordereau.sources.tables import read_codes, read_tables

LEDGER_TABLES = ("policy_versions", "billing_transactions", "billing_terms")
TERM_KEY = ["policy_num", "effective_date"]
SETTLING_MINUTES = 30

IS_POLICY_SOURCE = "source = 'Policy'"
IS_BILLING_SOURCE = "source = 'Billing'"
_FEES_AND_TAXES = f"CAST({' + '.join(f'coalesce({name}, 0)' for name in BILLING_FEE_COLUMNS)} AS {MONEY})"


def resolve_term_policy_numbers(terms: DataFrame, versions: DataFrame) -> DataFrame:
    """Resolve the full ``policy_number`` of each term in either system, recording the rule used in ``resolved_by``.

    In order of precedence: the override entered on the billing term, the smallest policy number among versions with
    the same base number and effective date, then the billing term's base number.
    """
    candidates = union_by_name(
        terms.selectExpr(
            *TERM_KEY, "nullif(number_io, '') AS override", "policy_num AS term"
        ),
        versions.select(
            billing_number("policy_number").alias("policy_num"),
            "effective_date",
            F.expr("policy_number AS version"),
        ),
    )
    rules = ("override", "version", "term")
    when_clauses = " ".join(
        f"WHEN min({rule}) IS NOT NULL THEN '{rule}'" for rule in rules
    )
    return candidates.groupBy(*TERM_KEY).agg(
        F.coalesce(*map(F.min, rules)).alias("policy_number"),
        F.expr(f"CASE {when_clauses} END AS resolved_by"),
    )


def filter_billable_versions(versions: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep the versions expected in billing: committed ones, excluding non-renewals and unbilled statuses."""
    committed = versions.where(f"{IS_COMMITTED} AND txn_type != 'Non Renewals'")
    return filter_not_in_code_list(committed, codes, "UNBILLED_STATUS", "policy_status")


def filter_settled_records(
    versions: DataFrame,
    transactions: DataFrame,
    codes: DataFrame,
    run_at: datetime,
    settling_minutes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return billable versions and billing transactions that are at least ``settling_minutes`` old at ``run_at``."""
    cutoff = utc_literal(run_at - timedelta(minutes=settling_minutes))
    return (
        filter_billable_versions(
            versions.where(F.col("last_updated_on") <= cutoff), codes
        ),
        transactions.where(F.col("time_stamp") <= cutoff),
    )


def union_term_amounts(versions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union committed versions and billing transactions into rows of ``source``, billing term key and ``amount``."""
    committed = versions.where(IS_COMMITTED).withColumn(
        "policy_num", billing_number("policy_number")
    )
    return union_by_name(
        committed.selectExpr(
            "'Policy' AS source", *TERM_KEY, "effective_premium AS amount"
        ),
        transactions.selectExpr("'Billing' AS source", *TERM_KEY, "premium AS amount"),
    ).where("policy_num IS NOT NULL AND effective_date IS NOT NULL")


def normalize_policy_versions(versions: DataFrame) -> DataFrame:
    """Map policy versions to the common ledger schema. Their fees already include taxes."""
    return versions.withColumn(
        "fees_and_taxes", F.zeroifnull(array_sum("fees.amount"))
    ).selectExpr(
        "'Policy' AS source",
        "policy_number",
        "account_number",
        "effective_date",
        "txn_number AS sequence_no",
        "txn_date AS transaction_date",
        "txn_type AS transaction_type",
        "effective_premium AS amount",
        "annual_premium AS term_premium",
        "fees_and_taxes",
    )


def normalize_billing_transactions(transactions: DataFrame) -> DataFrame:
    """Map billing transactions to the common ledger schema, leaving the base number and status reason unresolved."""
    return transactions.selectExpr(
        "'Billing' AS source",
        *TERM_KEY,
        "account_number",
        "endorsement AS sequence_no",
        "CAST(endorsement_date AS timestamp_ntz) AS transaction_date",
        "status_reason",
        "premium AS amount",
        "total_premium_on_term AS term_premium",
        f"{_FEES_AND_TAXES} AS fees_and_taxes",
    )


def with_transaction_type(transactions: DataFrame, codes: DataFrame) -> DataFrame:
    return decode(
        transactions,
        codes,
        "STATUS_REASON",
        "status_reason",
        transaction_type="description",
    )


def reconciliation_ledger(
    spark: SparkSession,
    source: str,
    run_at: datetime = RUN_AT,
    settling_minutes: int = SETTLING_MINUTES,
    policy_numbers: Sequence[str] | None = None,
) -> DataFrame:
    """Return every policy and billing row that the reconciliation compares, for investigating discrepancies.

    If ``policy_numbers`` is given, only those policies are included.
    """
    versions, transactions, terms = read_tables(spark, source, *LEDGER_TABLES)
    codes = read_codes(spark, source)
    settled_versions, settled_txns = filter_settled_records(
        versions, transactions, codes, run_at, settling_minutes
    )
    billing_df = salted_join(
        normalize_billing_transactions(settled_txns),
        resolve_term_policy_numbers(terms, versions),
        TERM_KEY,
        "left",
    )
    policy_df = normalize_policy_versions(settled_versions)
    ledger = policy_df.unionByName(
        with_transaction_type(billing_df, codes).select(*policy_df.columns)
    )
    return (
        ledger
        if policy_numbers is None
        else ledger.where(F.col("policy_number").isin(list(policy_numbers)))
    )


def resolve_billing_term_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Return every billing transaction with its full policy number, transaction type and total fees and taxes."""
    versions, transactions, terms = read_tables(spark, source, *LEDGER_TABLES)
    codes = read_codes(spark, source)
    passthrough_cols = (*TERM_KEY, "endorsement", "endorsement_date", "premium")
    billing_df = transactions.selectExpr(
        *passthrough_cols, "status_reason", f"{_FEES_AND_TAXES} AS fees_and_taxes"
    )
    resolved_df = salted_join(
        billing_df, resolve_term_policy_numbers(terms, versions), TERM_KEY, "left"
    )
    enriched_df = with_transaction_type(resolved_df, codes).fillna(
        {"resolved_by": "unresolved"}
    )
    return enriched_df.select(
        *passthrough_cols,
        "policy_number",
        "resolved_by",
        "transaction_type",
        "fees_and_taxes",
    )
