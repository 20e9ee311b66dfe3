"""Portfolio metrics: agency performance, renewal retention, quote-to-bind conversion and policy counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.losses import PAID, filter_valid_movements
from bordereau.defaults import AS_OF
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.money import total, totals
from bordereau.functions.policy_fields import (
    IS_CANCELLATION,
    IS_COMMITTED,
    IS_COMMITTED_TRIMMED,
    IS_NEW_BUSINESS,
)
from bordereau.functions.policy_numbers import policy_state, next_renewal_number
from bordereau.operators.codes import decode
from bordereau.operators.joins import join_null_safe
from bordereau.operators.ordering import exact_median, get_latest_records
from bordereau.policies.history import TRANSACTION_ORDER
from bordereau.sources.scratch import materialize
from bordereau.sources.tables import read_codes, read_table, read_tables

# Maps each funnel stage to the quote status that marks it.
FUNNEL_STAGES = {
    "submitted": "Submission",
    "offered": "Quote Offered",
    "bound": "Policy In Force",
    "declined": "Submission Declined",
}

# An HLL sketch with 2**14 buckets estimates distinct counts with a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def agency_scorecard(
    spark: SparkSession, source: str, product: str = "Personal Auto"
) -> DataFrame:
    """Summarize terms, cancellations, written premium, paid losses and loss ratio by agency."""
    versions_df, claims_df = read_tables(
        spark, source, "policy_versions", "claim_ledger"
    )
    codes_df = read_codes(spark, source)
    terms_df = (
        versions_df.where(f"{IS_COMMITTED} AND policy_number IS NOT NULL")
        .where(F.col("product") == product)
        .groupBy("policy_number")
        .agg(
            F.expr("max(agency_code) AS agency_code"),
            F.expr("bool_or(txn_type = 'Cancellation') AS was_cancelled"),
            total("effective_premium", "txn_type != 'Cancellation'").alias(
                "grosswritten"
            ),
            total("effective_premium").alias("netwritten"),
        )
    )
    losses_df = (
        filter_valid_movements(claims_df, codes_df)
        .groupBy("policy_number")
        .agg(total(PAID).alias("paid"))
    )
    agencies_df = (
        terms_df.join(losses_df, "policy_number", "left")
        .groupBy("agency_code")
        .agg(
            F.expr("count(*) AS terms"),
            F.expr("count_if(was_cancelled) AS cancelled_terms"),
            *totals("grosswritten", "netwritten", "paid"),
        )
    )
    return decode(
        agencies_df, codes_df, "AGENCY", "agency_code", agency_name="description"
    ).selectExpr(
        "agency_code",
        "agency_name",
        "* EXCEPT (agency_code, agency_name)",
        "coalesce(try_divide(double(paid), grosswritten), 0) AS loss_ratio",
    )


def renewal_retention(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute retention and renewal premium for expired, non-cancelled terms by month, state and product."""
    versions_df = (
        read_table(spark, source, "policy_versions")
        .where(f"{IS_COMMITTED_TRIMMED} AND policy_number IS NOT NULL")
        .select(
            "policy_number",
            *TRANSACTION_ORDER,
            "txn_type",
            "product",
            "expiration_date",
            "annual_premium",
        )
    )
    opening_premiums_df = versions_df.groupBy(F.expr("policy_number AS successor")).agg(
        F.min_by("annual_premium", F.struct(*TRANSACTION_ORDER)).alias(
            "opening_premium"
        )
    )
    return (
        get_latest_records(versions_df, ["policy_number"], TRANSACTION_ORDER)
        .where(f"expiration_date < DATE'{as_of}' AND ({IS_CANCELLATION}) IS NOT TRUE")
        .withColumn("next_number", next_renewal_number("policy_number"))
        .join(opening_premiums_df, F.expr("next_number = successor"), "left")
        .groupBy(
            truncate_to_month("expiration_date").alias("expiry_month"),
            policy_state(),
            "product",
        )
        .agg(
            F.expr("count(*) AS due_terms"),
            F.expr("count(successor) AS renewed_terms"),
            F.expr("count(successor) / count(*) AS retention"),
            total("annual_premium", "successor IS NOT NULL").alias("expiring_premium"),
            total("opening_premium").alias("renewal_premium"),
        )
    )


def quote_to_bind_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the quotes reaching each funnel stage and compute the exact median time to bind, by month and product."""
    stage_time_exprs = (
        f"array_min(filter(status_history, change -> change.new_status = '{status}').changed_date) AS {stage}"
        for stage, status in FUNNEL_STAGES.items()
    )
    quotes_df = materialize(
        read_table(spark, source, "policy_versions")
        .where(IS_NEW_BUSINESS)
        .selectExpr(
            "product",
            "array_min(status_history.changed_date) AS started",
            *stage_time_exprs,
        )
        .where("started IS NOT NULL")
        .withColumns(
            {
                "start_month": truncate_to_month("started"),
                "seconds": F.expr("CAST(bound - started AS decimal(18,6))"),
            }
        )
    )
    cohort_keys = ["start_month", "product"]
    counts_df = quotes_df.groupBy(*cohort_keys).agg(
        F.expr("count(*) AS quotes"),
        *(F.count(stage).alias(stage) for stage in FUNNEL_STAGES),
        F.expr("count(bound) / count(*) AS bind_rate"),
    )
    return join_null_safe(
        counts_df, exact_median(quotes_df, cohort_keys, "seconds"), cohort_keys, "left"
    ).selectExpr("* EXCEPT (median)", "double(median) / 3600 AS median_hours_to_bind")


def approx_policy_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct policy counts by coverage, month and state, with rollups across states and months.

    Distinct counts are not additive, so the rollups merge the HyperLogLog sketches built at the finest grain.
    """
    versions_df, coverages_df = read_tables(
        spark, source, "policy_versions", "vehicle_coverages"
    )
    booked_df = versions_df.where(
        f"{IS_COMMITTED} AND policy_number IS NOT NULL AND txn_date IS NOT NULL"
    ).select(
        "policy_ref",
        truncate_to_month("txn_date").alias("period_start"),
        policy_state(),
        # Hash the policy number because the sketch would ignore an empty string.
        F.expr("xxhash64(policy_number) AS policy"),
    )
    coverage_names_df = coverages_df.where("name IS NOT NULL").selectExpr(
        "policy_ref", "name AS coverage"
    )
    group_keys = ["coverage", "period_start", "policy_state"]
    return (
        coverage_names_df.distinct()
        .join(booked_df, "policy_ref")
        .groupBy(*group_keys)
        .agg(F.hll_sketch_agg("policy", SKETCH_LG_CONFIG_K).alias("sketch"))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("policies"))
        .selectExpr(
            "nvl2(policy_state, 'state_month', nvl2(period_start, 'month', 'all')) AS level",
            "*",
        )
    )
