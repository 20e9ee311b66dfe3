"""Transaction register: all reportable policy transactions and paid fees, by booking month."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.fees import IS_ACTIVE_LINK, filter_paid_fees
from bordereau.defaults import AS_OF, default_run_time
from bordereau.functions.dates import (
    truncate_to_month,
    run_timestamp_columns,
    format_us_date,
)
from bordereau.functions.money import MONEY, array_sum
from bordereau.functions.policy_fields import IS_COMMITTED, IS_NEW_BUSINESS
from bordereau.functions.policy_numbers import product_prefix, serial_part
from bordereau.operators.joins import union_by_name
from bordereau.operators.periods import Period, span, trailing_months
from bordereau.operators.schema import conform_to_schema
from bordereau.operators.skew import salted_many_to_many_join
from bordereau.sources.controls import build_money_controls
from bordereau.sources.scratch import materialize
from bordereau.sources.store import StoredTable, get_output_table
from bordereau.sources.tables import read_tables

REGISTER_TABLE = "transaction_register"
POLICY_PAGE = "Issued Policies Transaction Register"
FEE_PAGE = "Billing Fees Transaction Register"

AMOUNT_COLUMNS = ("inforce_prem", "written_prem", "inforce_fees", "written_fees")
_DETAIL_SCHEMA = """
    startdate date, enddate date, policytype string, policynumber string,
    transaction_eff_date string, transaction_type string, effective_type string
"""
REGISTER_SCHEMA = f"""
    ReportPageName string, rundate string, runtime string, {_DETAIL_SCHEMA},
    {", ".join(f"{name} double" for name in AMOUNT_COLUMNS)}, taxes double, misc double
"""

# Policy statuses whose voided transactions are still reported, mapped to the required transaction type (None for any).
VOIDED_TRANSACTION_LABELS = {
    "Pending Cancellation": "Cancellation",
    "Renewal-Offered": "Renewal",
    "Rescind": "Reinstate",
    "Non-Renewal - Added": None,
}

_LABEL_SQL = f"""
    CASE WHEN is_voided THEN replace(policy_status, ' - Added')
         WHEN {IS_NEW_BUSINESS} THEN 'New Business'
         WHEN txn_type = 'Cancellation' THEN 'Cancellation - ' || premium_type
         ELSE txn_type END
"""
_TIMING_SQL = "CASE WHEN effective < enddate THEN 'Current' WHEN effective >= enddate THEN 'Future' END"


def register_rows(
    versions: DataFrame, entries: DataFrame, links: DataFrame, within: Period
) -> DataFrame:
    """Build the register for a period, with decimal amounts. Each fee appears once per active policy on its account."""
    fees = salted_many_to_many_join(
        filter_paid_fees(entries, within).selectExpr(
            "* EXCEPT (fee)", "fee.register_label"
        ),
        links.where(IS_ACTIVE_LINK).select("account_number", "policy_num"),
        ["account_number"],
    ).selectExpr(
        f"'{FEE_PAGE}' AS ReportPageName",
        "policy_num AS policy_number",
        "entry_date AS booked",
        "entry_date AS effective",
        "register_label AS transaction_type",
        "0 AS inforce_prem",
        "0 AS written_prem",
        "amount AS inforce_fees",
        "amount AS written_fees",
    )
    versions_with_fees = versions.where("array_size(fees) > 0").withColumns(
        {
            "term_fees": array_sum("fees.annual_amount"),
            "charged_fees": array_sum("fees.amount"),
        }
    )
    return with_register_columns(
        union_by_name(build_register_entries(versions_with_fees, within), fees)
    )


def with_register_columns(entries: DataFrame) -> DataFrame:
    """Add the booking month bounds, policy number components, formatted effective date and effective type."""
    return (
        entries.withColumns({name: F.col(name).cast(MONEY) for name in AMOUNT_COLUMNS})
        .withColumn("startdate", truncate_to_month("booked"))
        .withColumn("enddate", F.add_months("startdate", 1))
        .withColumns(
            {
                "policytype": product_prefix("policy_number"),
                "policynumber": serial_part("policy_number"),
                "transaction_eff_date": format_us_date("effective"),
                "effective_type": F.expr(_TIMING_SQL),
            }
        )
    )


def build_register_entries(versions: DataFrame, within: Period) -> DataFrame:
    """Build register entries from policy versions that have pre-aggregated ``term_fees`` and ``charged_fees`` columns.

    In-force amounts are negated for cancellations, and all amounts are zero for voided transactions.
    """
    reportable_void_sql = " OR ".join(
        f"policy_status = '{status}'"
        + (f" AND txn_type = '{txn_type}'" if txn_type else "")
        for status, txn_type in VOIDED_TRANSACTION_LABELS.items()
    )
    return (
        versions.where(within.holds("txn_date"))
        .where(f"{IS_COMMITTED} OR txn_status = 'Voided' AND ({reportable_void_sql})")
        .selectExpr(
            "*",
            "txn_status = 'Voided' AS is_voided",
            "txn_status = 'Voided' OR txn_type <=> 'Endorsement' AS is_free_of_fees",
            "if(txn_type = 'Cancellation', -1, 1) AS direction",
        )
        .selectExpr(
            f"'{POLICY_PAGE}' AS ReportPageName",
            "policy_ref",
            "policy_number",
            "to_date(txn_date) AS booked",
            "txn_effective_date AS effective",
            f"{_LABEL_SQL} AS transaction_type",
            "if(is_voided, 0, direction * annual_premium) AS inforce_prem",
            "if(is_voided, 0, effective_premium) AS written_prem",
            "if(is_free_of_fees, 0, direction * term_fees) AS inforce_fees",
            "if(is_free_of_fees, 0, charged_fees) AS written_fees",
        )
    )


def write_register(rows: DataFrame, table: StoredTable, run_at: datetime) -> DataFrame:
    """Overwrite a register table, which stores amounts as doubles, and return the rows with exact decimal amounts."""
    register = materialize(rows)
    output_rows = register.withColumns(
        run_timestamp_columns(run_at) | {"taxes": F.lit(0), "misc": F.lit(0)}
    )
    table.replace(
        conform_to_schema(output_rows, REGISTER_SCHEMA),
        controls=build_money_controls("written_prem"),
    )
    return register


def transaction_register(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    months: int = 12,
    run_at: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the register table with policy transactions and paid fees for the last ``months`` months through ``as_of``."""
    tables = read_tables(
        spark, source, "policy_versions", "billing_entries", "billing_accounts"
    )
    rows = register_rows(*tables, span(trailing_months(as_of, months)))
    register = write_register(
        rows,
        get_output_table(spark, target, REGISTER_TABLE),
        run_at or default_run_time(as_of),
    )
    return conform_to_schema(
        register,
        f"{_DETAIL_SCHEMA}, {', '.join(f'{name} {MONEY}' for name in AMOUNT_COLUMNS)}",
    )
