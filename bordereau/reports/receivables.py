"""Receivables aging report: the outstanding balance of each billing account by age band."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bordereau.defaults import AS_OF
from bordereau.functions.money import MONEY, total
from bordereau.operators.joins import union_by_name
from bordereau.reconciliation.ledgers import normalize_billing_transactions
from bordereau.reports.billing import filter_posted_payments
from bordereau.sources.tables import read_codes, read_tables

# Maps each report column to the minimum age, in days, of the charges it includes.
AGE_BANDS = {
    "over_90_days": 91,
    "days_61_to_90": 61,
    "days_31_to_60": 31,
    "up_to_30_days": 0,
}


def age_balances(movements: DataFrame, as_of: date) -> DataFrame:
    """Split each account's outstanding charges (positive ``amount``) into age bands based on ``day``.

    Credits apply to the oldest charges first (FIFO). The amount outstanding at or above a given age is therefore the
    sum of those charges minus all credits, which needs a single aggregation and no per-account sort.
    """
    cumulative_charges = (
        total(
            "amount", f"amount > 0 AND datediff(DATE'{as_of}', day) >= {min_days}"
        ).alias(band)
        for band, min_days in AGE_BANDS.items()
    )
    by_account = movements.where(f"day <= DATE'{as_of}'").groupBy("account_number")
    outstanding_exprs = [f"greatest({band} - credits, 0)" for band in AGE_BANDS]
    band_operands = zip(AGE_BANDS, outstanding_exprs, ["0", *outstanding_exprs])
    band_exprs = (
        f"CAST({cumulative} - {older} AS {MONEY}) AS {band}"
        for band, cumulative, older in band_operands
    )
    return (
        by_account.agg(
            total("amount").alias("balance"),
            total("-amount", "amount < 0").alias("credits"),
            *cumulative_charges,
        )
        .where("balance > 0")
        .selectExpr("account_number", "balance", *band_exprs)
    )


def receivables_aging(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return billed premium, fees and taxes not yet covered by posted payments, per account and age band."""
    transactions, entries = read_tables(
        spark, source, "billing_transactions", "billing_entries"
    )
    charges = normalize_billing_transactions(transactions)
    payments = filter_posted_payments(entries, read_codes(spark, source))
    charge_expr = "coalesce(amount, 0) + fees_and_taxes AS amount"
    movements = union_by_name(
        charges.selectExpr(
            "account_number", "to_date(transaction_date) AS day", charge_expr
        ),
        payments.selectExpr("account_number", "entry_date AS day", "-amount AS amount"),
    )
    return age_balances(movements.where("account_number IS NOT NULL"), as_of)
