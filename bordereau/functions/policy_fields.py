"""Expressions derived from the columns and nested arrays of a policy version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.functions.json_values import allow_duplicate_json_keys, parse_json_strict

# Accounting reports match the status exactly; policy-level reports trim surrounding spaces first.
IS_COMMITTED = "txn_status = 'Committed'"
IS_COMMITTED_TRIMMED = "trim(txn_status) = 'Committed'"

IS_NEW_BUSINESS = "txn_type IN ('NEW', 'Policy')"
IS_CANCELLATION = "txn_type IN ('Cancellation', 'Cancel')"
TERM_DAYS = "datediff(expiration_date, effective_date)"


def report_day() -> Column:
    """Return the premium reporting date: the later of the booking and effective dates, or null if either is null."""
    return F.expr("""
        CASE WHEN txn_date IS NOT NULL AND txn_effective_date IS NOT NULL
             THEN greatest(to_date(txn_date), txn_effective_date) END AS report_day
    """)


def selected_plans(versions_df: DataFrame) -> Column:
    """Return the selected pay plans as an array of variants, or null if the JSON is malformed."""
    allow_duplicate_json_keys(versions_df.sparkSession)
    return F.filter(
        parse_json_strict("payplan_json", "array<variant>"),
        lambda plan: F.try_variant_get(plan, "$.IsSelected", "string") == "true",
    )


def first_selected_plan_name(versions_df: DataFrame) -> Column:
    return F.try_variant_get(
        F.get(selected_plans(versions_df), 0), "$.PPDescription", "string"
    )
