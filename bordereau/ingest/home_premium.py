"""Home premium computed directly from the landed documents, for use before the tables are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.coercion import LEADING_DATE
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.json_values import json_as
from bordereau.functions.money import MONEY, array_sum, total
from bordereau.functions.policy_fields import IS_COMMITTED, report_day
from bordereau.functions.policy_numbers import policy_state
from bordereau.ingest.deliveries import (
    documents,
    get_latest_deliveries,
    read_deliveries,
)
from bordereau.operators.nested import extract_variant_fields

_FIELDS = {
    "policy_number": "PolicyNumber",
    "agency_code": "Agency.Code",
    "txn_status": "Transaction.Status",
    "txn_type": "Transaction.Type",
    "txn_date": ("Transaction.Date", LEADING_DATE),
    "txn_effective_date": ("Transaction.EffectiveDate", LEADING_DATE),
    "premium": ("TransactionTotalPremium.EffectivePremium", MONEY),
}


def home_premium_from_documents(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate home premium and fees by month, state and agency, using each committed version's latest delivery."""
    version_deliveries = read_deliveries(spark, source).where("container = 'versions'")
    sections = (
        "PolicyNumber",
        "Agency",
        "Transaction",
        "TransactionTotalPremium",
        "FeesAndTaxes",
    )
    transactions = (
        extract_variant_fields(documents(version_deliveries, *sections), **_FIELDS)
        .withColumn("fees", json_as("FeesAndTaxes", "array<struct<Amount:string>>"))
        .withColumn("fee_total", array_sum(f"try_cast(fees.Amount AS array<{MONEY}>)"))
        .select("policy_ref", "landing_id", *_FIELDS, "fee_total")
    )
    return (
        get_latest_deliveries(transactions)
        .select("*", report_day())
        .where(f"{IS_COMMITTED} AND report_day IS NOT NULL")
        .groupBy(
            truncate_to_month("report_day").alias("period_start"),
            policy_state(),
            "agency_code",
        )
        .agg(
            F.expr("count(*) AS transactions"),
            total("premium", "txn_type != 'Cancellation'").alias("grosswritten"),
            total("premium").alias("netwritten"),
            total("fee_total").alias("fees_and_taxes"),
        )
    )
