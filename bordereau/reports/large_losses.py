"""Coverage details of policies with large losses, for reinsurer notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.losses import INCURRED, filter_valid_movements
from bordereau.functions.money import total
from bordereau.functions.policy_fields import IS_COMMITTED
from bordereau.operators.key_filter import KeyFilter
from bordereau.operators.skew import salted_join
from bordereau.sources.scratch import materialize_sized
from bordereau.sources.tables import read_codes, read_tables

LARGE_LOSS_THRESHOLD = 25_000


def large_loss_coverages(
    spark: SparkSession, source: str, threshold: int = LARGE_LOSS_THRESHOLD
) -> DataFrame:
    """Return large-claim totals and premium per coverage for policies with a claim incurred at ``threshold`` or more.

    These policies are a small subset, but can still be too many to broadcast. Bloom filters on ``policy_number`` and
    then ``policy_ref`` prune nearly all other versions and coverage lines before the shuffles. A policy with no
    committed coverage lines gets one row with a null coverage.
    """
    claims, versions, lines = read_tables(
        spark, source, "claim_ledger", "policy_versions", "vehicle_coverages"
    )
    large_loss_policies = materialize_sized(
        filter_valid_movements(
            claims.dropna(subset=["policy_number", "claim_number"]),
            read_codes(spark, source),
        )
        .groupBy("policy_number", "claim_number")
        .agg(total(INCURRED).alias("incurred"))
        .where(F.col("incurred") >= threshold)
        .groupBy("policy_number")
        .agg(
            F.expr("count(*) AS large_claims"),
            total("incurred").alias("large_incurred"),
        )
    )
    committed_versions = versions.where(IS_COMMITTED).select(
        "policy_number", "policy_ref"
    )
    matched_versions = materialize_sized(
        KeyFilter(large_loss_policies.select("policy_number")).matching(
            committed_versions
        )
    )
    premiums = lines.selectExpr(
        "policy_ref", "name", "unit_id", "effective_premium AS premium"
    )
    coverage_totals = (
        salted_join(
            KeyFilter(matched_versions.select("policy_ref")).candidates(premiums),
            matched_versions,
            ["policy_ref"],
        )
        .groupBy("policy_number", F.expr("name AS coverage"))
        .agg(
            F.expr("count(DISTINCT unit_id) AS vehicles"),
            total("premium").alias("written_premium"),
        )
    )
    return large_loss_policies.join(coverage_totals, "policy_number", "left").fillna(
        0, ["vehicles", "written_premium"]
    )
