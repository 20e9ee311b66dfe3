"""Contact lists for cancelled policies and policies pending cancellation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF, HOUSE_COMPANY
from bordereau.functions.policy_numbers import product_prefix, serial_part
from bordereau.functions.text import capitalize_words, full_name
from bordereau.operators.codes import decode
from bordereau.operators.nested import explode_with_ordinal
from bordereau.sources.tables import read_codes, read_table

# Policy statuses included in the call list, and those treated as cancelled.
CALL_STATUSES = (
    "Active Policy",
    "Pending Cancellation",
    "Pending Cancellation-Signed Application",
    "Cancellation Signature Pending",
    "Policy Cancelled",
)
CANCELLED_STATUSES = ("Policy Cancelled", "Policy Cancelled - Signature Pending")


def pending_cancellation_calls(
    spark: SparkSession, source: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return insureds' phone numbers for recently changed policies that are active, pending cancellation or cancelled.

    A policy is included if its transaction is effective no earlier than ``days`` days before ``as_of``.
    """
    calls = (
        read_table(spark, source, "policy_current")
        .where(F.col("policy_status").isin(*CALL_STATUSES))
        .where(f"txn_effective_date >= DATE'{as_of - timedelta(days=days)}'")
        .withColumn(
            "insured_name", capitalize_words(full_name("first_name", "last_name"))
        )
        .selectExpr(
            "policy_ref",
            "explode(array_distinct(filter(communications, c -> c.type = 'PhNo').value)) AS phone",
            "policy_number",
            "policy_status",
            "insured_name",
            "effective_date",
            "expiration_date",
            "txn_effective_date",
            "reason",
            "agent_code",
        )
    )
    return decode(
        calls,
        read_codes(spark, source),
        "AGENCY_LOCATION",
        "agent_code",
        agency_city="description",
    )


def cancelled_policy_extract(spark: SparkSession, source: str) -> DataFrame:
    """Return cancelled policies with address, agency, premiums and reason, one row per phone contact."""
    cancelled_policies = read_table(spark, source, "policy_current").where(
        F.col("policy_status").isin(*CANCELLED_STATUSES)
    )
    return (
        explode_with_ordinal(
            cancelled_policies, "communications", "contact_no", "contact"
        )
        .where("contact.type = 'PhNo'")
        .withColumns(
            {
                "prefix": product_prefix("policy_number"),
                "serial": serial_part("policy_number"),
            }
        )
        .selectExpr(
            "policy_ref",
            "contact_no",
            f"'{HOUSE_COMPANY}' AS company",
            "prefix",
            "serial",
            "'C' AS status_code",
            "first_name",
            "last_name",
            "concat_ws('', street, 'PO Box ' || nullif(po_box, '')) AS mailing_address",
            "city",
            "county",
            "state",
            "postal_code",
            "contact.value AS phone",
            "'Mobile' AS phone_type",
            "agency_code",
            "agency_name",
            "effective_date",
            "expiration_date",
            "bind_date",
            "txn_effective_date AS cancellation_date",
            "reason",
            "effective_premium",
            "annual_premium",
            "effective_premium_with_fees",
            "annual_premium_with_fees",
        )
    )
