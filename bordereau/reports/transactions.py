"""Per-client transaction listings and the policy status timeline."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import ensure_min_parallelism
from bordereau.defaults import AS_OF, CLIENT
from bordereau.functions.dates import format_date_key, format_us_date
from bordereau.functions.json_values import json_as
from bordereau.functions.money import MONEY
from bordereau.functions.policy_fields import (
    IS_COMMITTED,
    IS_NEW_BUSINESS,
    first_selected_plan_name,
    selected_plans,
)
from bordereau.functions.text import capitalize, full_name, is_not_blank
from bordereau.operators.joins import distinct_keys_with_flag, union_by_name
from bordereau.operators.nested import extract_variant_fields
from bordereau.operators.skew import find_hot_keys, salted_join
from bordereau.policies.current import ISSUED_NUMBER_LENGTH, with_primary_contacts
from bordereau.policies.history import REINSTATEMENT_DAYS
from bordereau.reports.agencies import with_agency_labels
from bordereau.sources.catalog import publish_view
from bordereau.sources.tables import read_codes, read_tables

RENEWAL_OFFER_DAYS = 30

# Maps each timeline column to the lifecycle status whose earliest timestamp it holds.
MILESTONES = {
    "quote_indication_at": "Quote Indication",
    "submitted_at": "Submission",
    "quote_offered_at": "Quote Offered",
    "bind_requested_at": "Bind Request Awaiting UW Review",
    "approved_at": "Application Approved",
    "declined_at": "Submission Declined",
    "quote_expired_at": "Quote Expired",
    "in_force_at": "Policy In Force",
    "endorsement_initiated_at": "Endorsement Initiated",
    "endorsed_at": "Policy In Force-Endorsed",
    "cancellation_initiated_at": "Cancellation Initiated",
    "reinstated_at": "Policy In Force-ReInstated",
}

COMMITTED_LABEL_EXPR = f"""
    CASE WHEN {IS_NEW_BUSINESS} THEN 'New Business' WHEN txn_type = 'Reinstate' THEN 'Reinstatement' ELSE txn_type END
"""


def derive_business_label(as_of: date) -> Column:
    """Derive a transaction's business label. Notices and offers are stored as voided or pending transactions."""
    offer_cutoff = as_of - timedelta(days=RENEWAL_OFFER_DAYS)
    return F.expr(f"""
        CASE WHEN {IS_COMMITTED} THEN {COMMITTED_LABEL_EXPR}
             WHEN txn_status IS DISTINCT FROM 'Voided'
                 THEN if(policy_status = 'Pending Cancellation-Signed Application', 'Cancellation Notice', txn_type)
             WHEN txn_type = 'Cancellation' THEN 'Pending Cancellation'
             WHEN txn_type = 'Reinstate' AND policy_status = 'Rescind' THEN 'Reinstatement'
             WHEN txn_type = 'Renewal' AND effective_date >= DATE'{offer_cutoff}' THEN 'Renewal Offered'
             ELSE txn_type END
    """)


def build_transaction_rows(
    versions: DataFrame, current_policies: DataFrame, codes: DataFrame, as_of: date
) -> DataFrame:
    """Build labelled rows for every version and expiration, one per selected pay plan and agency location."""
    last_installment_expr = f"""
        array_max(transform(installments, i -> (try_cast(left(i.Date, 10) AS date) AS due,
                                                try_cast(i.DownPay AS {MONEY}) AS amount))).amount
    """
    premium_needed_expr = "CASE policy_status WHEN 'Pending Cancellation' THEN 0 WHEN 'Policy Cancelled' THEN effective_premium END"
    in_reinstatement_window = f"(effective_date >= DATE'{as_of - timedelta(days=REINSTATEMENT_DAYS)}') IS TRUE"
    version_plans = extract_variant_fields(
        versions.withColumn("plan", F.explode_outer(selected_plans(versions))),
        plan_name="plan.PPDescription",
        plan_down_payment=("plan.DownPaymentAmount", MONEY),
    )
    transactions = version_plans.withColumn(
        "installments",
        json_as("plan.Installments", "array<struct<Date:string,DownPay:string>>"),
    ).withColumns(
        {
            "transaction_type": derive_business_label(as_of),
            "plan_installment": F.expr(last_installment_expr),
            "revised_term_premium": F.col("annual_premium"),
            "additional_premium": F.col("effective_premium"),
            "premium_needed": F.expr(premium_needed_expr),
            "eligible": F.expr(
                f"if(policy_status IN ('Pending Cancellation', 'Policy Cancelled'), {in_reinstatement_window}, NULL)"
            ),
        }
    )
    expirations = current_policies.where(
        f"policy_status = 'Expired' AND length(policy_number) >= {ISSUED_NUMBER_LENGTH}"
    ).withColumn("transaction_type", F.lit("Expiration"))
    labelled = with_agency_labels(
        union_by_name(transactions.drop("plan", "installments"), expirations), codes
    )
    return labelled.withColumn(
        "named_insured", full_name(capitalize("first_name"), capitalize("last_name"))
    )


def _load_client_transactions(
    spark: SparkSession, source: str, client: str, as_of: date
) -> DataFrame:
    tables = read_tables(spark, source, "policy_versions", "policy_current")
    versions, current_policies = (
        table.where(F.col("client") == client) for table in tables
    )
    return build_transaction_rows(
        ensure_min_parallelism(versions),
        current_policies,
        read_codes(spark, source),
        as_of,
    )


def _publish_listing(transactions: DataFrame) -> DataFrame:
    listing = transactions.withColumn(
        "date_id", format_date_key("last_updated_on")
    ).selectExpr(
        "policy_number",
        "transaction_type",
        "named_insured",
        "effective_date",
        "txn_effective_date",
        "plan_name",
        "effective_premium",
        "plan_down_payment",
        "plan_installment",
        "revised_term_premium",
        "additional_premium",
        "reason",
        "last_updated_on",
        "premium_needed",
        """CASE eligible WHEN true THEN 'Eligible for Reinstatement'
                         WHEN false THEN 'Not Eligible for Reinstatement' END AS reinstatement_status""",
        "agency_label",
        "agent_label",
        "agency_code",
        "agency_key",
        "date_id",
        "master_agency",
        "master_location",
    )
    return publish_view(listing, "daily_transaction_listing")


def daily_transaction_listing(
    spark: SparkSession, source: str, client: str = CLIENT, as_of: date = AS_OF
) -> DataFrame:
    """Publish a client's daily transactions as a view with the 22-column schema delivered to the client."""
    return _publish_listing(_load_client_transactions(spark, source, client, as_of))


def daily_transactions(
    spark: SparkSession, source: str, client: str = CLIENT, as_of: date = AS_OF
) -> DataFrame:
    """Return a client's transactions with business label, pay plan, reinstatement eligibility and master agency.

    Also publishes them as the view ``daily_transaction_listing``.
    """
    transactions = _load_client_transactions(spark, source, client, as_of)
    _publish_listing(transactions)
    return transactions.select(
        "policy_ref",
        "policy_number",
        "transaction_type",
        "named_insured",
        "effective_date",
        "txn_effective_date",
        "effective_premium",
        "reason",
        "last_updated_on",
        "plan_name",
        "plan_down_payment",
        "plan_installment",
        "premium_needed",
        "eligible",
        "agency_code",
        "master_agency",
        "location_code",
    )


def pending_signatures(
    spark: SparkSession,
    source: str,
    client: str = CLIENT,
    statuses: Sequence[str] | None = None,
    with_contacts: bool = False,
) -> DataFrame:
    """Return a client's e-signature listing, optionally filtered by policy ``statuses`` and with phones and emails.

    ``cancelled_flag`` marks policy numbers that need no follow-up because their current policy is cancelled or active.
    """
    versions, current_policies = read_tables(
        spark, source, "policy_versions", "policy_current"
    )
    versions = versions.where(
        (F.col("client") == client) & is_not_blank("policy_number")
    )
    if statuses is not None:
        versions = versions.where(F.col("policy_status").isin(list(statuses)))
    contact_columns = ("phones", "emails") if with_contacts else ()
    versions = ensure_min_parallelism(versions)
    enriched_versions = with_primary_contacts(versions).withColumn(
        "pay_plan", first_selected_plan_name(versions)
    )
    listing = with_agency_labels(enriched_versions, read_codes(spark, source)).select(
        "policy_ref",
        "location_code",
        "policy_number",
        "policy_status",
        "effective_date",
        "txn_effective_date",
        "pay_plan",
        full_name("first_name", "last_name").alias("named_insured"),
        "agency_label",
        "agent_label",
        "master_agency",
        "master_location",
        format_date_key("effective_date").alias("date_id"),
        *contact_columns,
    )
    join_keys = ["policy_number"]
    resolved_policies = distinct_keys_with_flag(
        current_policies.where(
            "policy_status IN ('Policy Cancelled', 'Active Policy')"
        ),
        join_keys,
        "settled",
    )
    flagged = salted_join(
        listing,
        resolved_policies,
        join_keys,
        "left",
        hot=find_hot_keys(versions, join_keys),
    )
    return flagged.selectExpr(*listing.columns, "if(settled, 1, 0) AS cancelled_flag")


def status_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return when each policy first reached each of twelve lifecycle statuses, for both history and current rows."""
    versions, current_policies = read_tables(
        spark, source, "policy_versions", "policy_current"
    )
    insured_columns = ("first_name", "middle_name", "last_name", "display_name")
    term_columns = ("policy_number", "effective_date", "product")
    status_changes = union_by_name(
        versions.selectExpr(
            "'Version' AS source",
            *insured_columns,
            *term_columns,
            "inline(status_history)",
        ),
        current_policies.selectExpr(
            "'Policy' AS source",
            *insured_columns,
            *term_columns,
            "inline(status_history)",
        ),
    )
    milestone_exprs = (
        f"min(if(new_status = '{status}', changed_date, NULL)) AS {name}"
        for name, status in MILESTONES.items()
    )
    person_name_expr = "first_name || ' ' || middle_name || ' ' || last_name"
    is_company = "trim(first_name) = '' AND trim(last_name) = ''"
    return (
        status_changes.groupBy("source", *insured_columns, *term_columns)
        .agg(*map(F.expr, milestone_exprs))
        .select(
            "source",
            F.expr(
                f"if({is_company}, display_name, {person_name_expr}) AS insured_name"
            ),
            "policy_number",
            "product",
            format_us_date("effective_date").alias("eff_date"),
            *MILESTONES,
        )
    )
