"""Fee income from policy versions and from two billing ledgers."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.vocabulary import FEE_ALIASES, apply_aliases
from bordereau.defaults import AS_OF
from bordereau.functions.money import total
from bordereau.functions.policy_fields import IS_COMMITTED
from bordereau.functions.policy_numbers import policy_state
from bordereau.operators.joins import union_by_name
from bordereau.operators.periods import (
    TRAILING_MONTHS,
    Period,
    assign_periods,
    distinct_periods,
    build_report_ranges,
    span,
)
from bordereau.sources.tables import read_tables

IS_ACTIVE_LINK = "policy_condition = 1"


class BilledFee(NamedTuple):
    """Report code and labels for a billed fee type."""

    report_code: str
    register_label: str
    description: str


# Reportable fees, keyed by billing ledger and fee code.
BILLED_FEES = {
    ("STATEMENT_FEE", 1): BilledFee("INSFEE", "Installment Fee", "Installment Fee"),
    ("BILLING_FEE", 2): BilledFee("NSF", "NSF Fee", "Non-Sufficient Funds Fee"),
    ("STATEMENT_FEE", 3): BilledFee("EFT", "EFT Fee", "EFT Fee"),
    ("BILLING_FEE", 4): BilledFee("RNS", "Reinstatement Fee", "Reinstatement Fee"),
    ("BILLING_FEE", 5): BilledFee("LAT", "Late Fee", "Late Fee"),
}


def filter_paid_fees(entries: DataFrame, period: Period) -> DataFrame:
    """Return the period's valid fee entries that are neither waived nor reversed, with their type in a ``fee`` struct."""
    fees_by_condition = {
        f"ledger = '{ledger}' AND fee_code = {code}": fee
        for (ledger, code), fee in BILLED_FEES.items()
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN ({', '.join(f'{value!r} AS {name}' for name, value in fee._asdict().items())})"
        for condition, fee in fees_by_condition.items()
    )
    return (
        entries.where(period.holds("entry_date"))
        .where(" OR ".join(fees_by_condition))
        .where(
            "is_valid = 1 AND is_waived != 1 AND (ledger != 'STATEMENT_FEE' OR is_reversed != 1)"
        )
        .selectExpr(
            "account_number", "entry_date", "amount", f"CASE {when_clauses} END AS fee"
        )
    )


def aggregate_fees_by_period(
    versions: DataFrame,
    entries: DataFrame,
    account_links: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Count and sum fee charges by period, state and fee code, keeping the alphabetically first description.

    A billed fee is counted once per active policy on its account. Installment fees are taken from billing only.
    """
    subtotal_aggs = (F.expr("count(*) AS charges"), total("amount").alias("amount"))
    policy_fees = (
        versions.where(IS_COMMITTED)
        .where(span(periods).holds("txn_date"))
        .select(F.expr("to_date(txn_date) AS day"), policy_state(), F.inline("fees"))
        .where("code != 'INSFEE'")
        .groupBy(
            "day",
            "policy_state",
            apply_aliases("code", FEE_ALIASES).alias("fee_code"),
            "description",
        )
        .agg(*subtotal_aggs, F.expr("1L AS policies"))
    )
    active_policy_counts = (
        account_links.where(IS_ACTIVE_LINK)
        .groupBy("account_number", policy_state("policy_num"))
        .agg(F.expr("count(*) AS policies"))
    )
    billed_fees = (
        filter_paid_fees(entries, span(periods))
        .selectExpr(
            "account_number",
            "entry_date AS day",
            "fee.report_code AS fee_code",
            "fee.description",
            "amount",
        )
        .groupBy("account_number", "day", "fee_code", "description")
        .agg(*subtotal_aggs)
        .join(active_policy_counts, "account_number")
    )
    return (
        assign_periods(union_by_name(policy_fees, billed_fees), "day", periods)
        .groupBy(*Period._fields, "policy_state", "fee_code")
        .agg(
            F.expr("sum(charges * policies) AS charges"),
            total("amount * policies").alias("fees"),
            F.expr("min(description) AS fee_desc"),
        )
    )


def fee_income(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Report monthly income from policy, billing and statement fees, by state and standardized fee code."""
    tables = read_tables(
        spark, source, "policy_versions", "billing_entries", "billing_accounts"
    )
    months = distinct_periods(build_report_ranges(as_of), TRAILING_MONTHS)
    return aggregate_fees_by_period(*tables, months).drop("period_end", "fee_desc")
