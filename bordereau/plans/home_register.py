"""Transaction register for home policies, built from the tables written by policy document ingestion."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from bordereau.defaults import AS_OF, default_run_time
from bordereau.functions.money import MONEY
from bordereau.ingest.policy_load import DEFAULT_CONTAINER, register_home_views
from bordereau.operators.periods import span, trailing_months
from bordereau.plans.register import (
    AMOUNT_COLUMNS,
    build_register_entries,
    write_register,
    with_register_columns,
)
from bordereau.sources.store import get_output_table

HOME_REGISTER_TABLE = "home_transaction_register"

HOME_TRANSACTIONS_SQL = f"""
    SELECT Policy_ref AS policy_ref, policy.PolicyNumber AS policy_number, policy.PolicyStatus AS policy_status,
           txn.Status AS txn_status, txn.Type AS txn_type, txn.PremiumType AS premium_type,
           txn.BookingDay AS txn_date, txn.EffectiveDate AS txn_effective_date,
           premium.AnnualPremium AS annual_premium, premium.EffectivePremium AS effective_premium,
           fees.term_fees, fees.charged_fees
    FROM IDENTIFIER(:Transaction) AS txn
    JOIN IDENTIFIER(:Policy) AS policy USING (Policy_ref)
    JOIN IDENTIFIER(:TransactionTotalPremium) AS premium USING (Policy_ref)
    JOIN (
        SELECT Policy_ref, CAST(sum(AnnualAmount) AS {MONEY}) AS term_fees, CAST(sum(Amount) AS {MONEY}) AS charged_fees
        FROM IDENTIFIER(:FeesAndTaxes)
        GROUP BY Policy_ref
    ) AS fees USING (Policy_ref)
"""


def home_transaction_register(
    spark: SparkSession,
    source: str,
    tables: str | None = None,
    as_of: date = AS_OF,
    months: int = 12,
    run_at: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the home transaction register table with the last ``months`` months through ``as_of``.

    Queries four ingested tables through SQL views and applies the same rules as ``transaction_register``. ``tables``
    is the target of ``ingest_policy_documents``; if it is omitted, the tables are first loaded from ``source``.
    """
    required_tables = (
        "Policy",
        "Transaction",
        "TransactionTotalPremium",
        "FeesAndTaxes",
    )
    versions = spark.sql(
        HOME_TRANSACTIONS_SQL,
        args=register_home_views(
            spark, source, tables, DEFAULT_CONTAINER, *required_tables
        ),
    )
    rows = with_register_columns(
        build_register_entries(versions, span(trailing_months(as_of, months)))
    )
    register = write_register(
        rows,
        get_output_table(spark, target, HOME_REGISTER_TABLE),
        run_at or default_run_time(as_of),
    )
    return register.selectExpr(
        "policy_ref",
        "startdate",
        "enddate",
        "policy_number",
        "effective AS transaction_eff_date",
        "transaction_type",
        "effective_type",
        *AMOUNT_COLUMNS,
    )
