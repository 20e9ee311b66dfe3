"""Current policy state. A policy number can have several current rows, which may conflict."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF
from bordereau.functions.policy_numbers import split_renewal_suffix
from bordereau.functions.text import join_distinct_sorted, is_not_blank
from bordereau.operators.codes import decode
from bordereau.operators.ordering import get_latest_records
from bordereau.policies.history import TRANSACTION_ORDER
from bordereau.sources.tables import read_codes, read_table

# Quotes have either no policy number or a shorter one than issued policies.
ISSUED_NUMBER_LENGTH = 13
IS_OWNER_POLICY = "is_non_owner != '1'"

_HAS_CANCELLED = "bool_or(policy_status <=> 'Policy Cancelled')"


def _with_active_flag(current_df: DataFrame, codes: DataFrame) -> DataFrame:
    flagged = decode(
        current_df, codes, "INACTIVE_STATUS", "policy_status", is_inactive="true"
    )
    return flagged.where("policy_status IS NOT NULL").withColumn(
        "is_live", F.isnull("is_inactive")
    )


def get_active_policy_numbers(
    current_df: DataFrame, codes: DataFrame, owners_only: bool = False
) -> DataFrame:
    """Return policy numbers with at least one current row outside the inactive statuses and no cancelled row."""
    is_eligible = f"is_live AND {IS_OWNER_POLICY}" if owners_only else "is_live"
    return (
        _with_active_flag(current_df, codes)
        .groupBy("policy_number")
        .agg(F.expr(f"bool_or({is_eligible}) AND NOT {_HAS_CANCELLED} AS is_active"))
        .where("is_active")
        .select("policy_number")
    )


def current_status_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find policy numbers whose current rows have conflicting statuses, and flag those that reports treat as active."""
    current_df = read_table(spark, source, "policy_current").where(
        is_not_blank("policy_number")
    )
    return (
        _with_active_flag(current_df, read_codes(spark, source))
        .groupBy("policy_number")
        .agg(
            F.expr("count(*) AS current_rows"),
            F.expr("collect_set(policy_status) AS statuses"),
            F.expr(f"{_HAS_CANCELLED} AS has_cancelled"),
            F.expr(f"bool_or(is_live) AND NOT {_HAS_CANCELLED} AS counts_as_active"),
            F.expr("count(oos_group) > 0 AS out_of_sequence"),
        )
        .where("array_size(statuses) > 1")
        .withColumn("statuses", join_distinct_sorted("statuses"))
    )


def lapsed_policies(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Return policies whose latest bound term has expired, with their term count and days since expiration."""
    base_number, renewal_no = split_renewal_suffix("policy_number")
    passthrough_cols = (
        "policy_number",
        "policy_status",
        "expiration_date",
        "agency_code",
        "annual_premium",
    )
    bound_terms = (
        read_table(spark, source, "policy_current")
        .where(
            f"length(policy_number) >= {ISSUED_NUMBER_LENGTH} AND bind_date IS NOT NULL"
        )
        .select(*TRANSACTION_ORDER, *passthrough_cols)
        .withColumns({"base_number": base_number, "renewal_no": renewal_no})
    )
    return (
        get_latest_records(
            bound_terms,
            ["base_number"],
            ["renewal_no", *TRANSACTION_ORDER],
            terms=F.count_distinct("renewal_no"),
        )
        .where("policy_status = 'Expired'")
        .selectExpr(
            "base_number",
            "policy_number",
            "renewal_no",
            "terms",
            "expiration_date",
            f"datediff(DATE'{as_of}', expiration_date) AS days_lapsed",
            "agency_code",
            "annual_premium",
        )
    )


def with_primary_contacts(policies: DataFrame) -> DataFrame:
    """Add ``phones`` and ``emails`` columns with the distinct primary contacts, sorted and comma-separated."""
    return policies.withColumns(
        {
            name: join_distinct_sorted(
                F.expr(
                    f"filter(communications, c -> c.type = '{kind}' AND c.sub_type = 'Primary').value"
                )
            )
            for name, kind in (("phones", "PhNo"), ("emails", "Email"))
        }
    )


def primary_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Return each current policy row's primary phone numbers and email addresses as two comma-separated lists."""
    contacts = with_primary_contacts(read_table(spark, source, "policy_current"))
    return contacts.select("policy_ref", "policy_number", "phones", "emails")
