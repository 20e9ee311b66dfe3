"""Audits for duplicate keys, which inflate report amounts, and orphan rows, which drop out of reports."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently
from bordereau.operators.joins import distinct_keys_with_flag, union_by_name
from bordereau.sources.scratch import materialize_sized
from bordereau.sources.tables import read_tables


class Relation(NamedTuple):
    """A foreign key relationship whose key columns have the same names in both tables."""

    child: str
    parent: str
    keys: tuple[str, ...]


RELATIONS = {
    "coverage_version": Relation(
        "vehicle_coverages", "policy_versions", ("policy_ref",)
    ),
    "coverage_vehicle": Relation(
        "vehicle_coverages", "vehicles", ("policy_ref", "unit_id")
    ),
    "claim_policy": Relation("claim_ledger", "policy_versions", ("policy_number",)),
    "transaction_term": Relation(
        "billing_transactions", "billing_terms", ("policy_num", "effective_date")
    ),
    "term_link": Relation(
        "billing_terms", "billing_accounts", ("account_number", "policy_num")
    ),
    "entry_account": Relation(
        "billing_entries", "billing_accounts", ("account_number",)
    ),
}


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and distinct row count (``variants``)."""
    # Duplicates are rare, so a cheap count of key hashes keeps most rows out of the two full-row shuffles below.
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize_sized(
        hashed_df.groupBy("_hash").count().where("count > 1").drop("count")
    )
    return (
        hashed_df.join(duplicate_hashes, "_hash", "left_semi")
        .groupBy(*df.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*keys)
        .agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS variants"))
        .where("copies > 1")
    )


def count_orphans(child_df: DataFrame, parent_df: DataFrame, *keys: str) -> DataFrame:
    """Return a single row with the counts of child rows, orphan rows and distinct orphan keys."""
    return (
        child_df.groupBy(*keys)
        .agg(F.expr("count(*) AS copies"))
        .join(
            distinct_keys_with_flag(parent_df, keys, "has_parent"), list(keys), "left"
        )
        .selectExpr(
            "coalesce(sum(copies), 0) AS child_rows",
            "coalesce(sum(if(has_parent, 0, copies)), 0) AS orphan_rows",
            "count_if(has_parent IS NULL) AS orphan_keys",
        )
    )


def duplicate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate vehicles, coverages, commission rates and fees within each version."""
    vehicles, coverages, versions = read_tables(
        spark, source, "vehicles", "vehicle_coverages", "policy_versions"
    )
    rates, fees = (
        versions.select("policy_ref", F.inline(name))
        for name in ("commission_rates", "fees")
    )
    checks = {
        "vehicle": (vehicles, ["unit_id"]),
        "coverage": (coverages, ["unit_id", "name"]),
        "rate": (rates, ["commission_type", "transaction_type"]),
        "fee": (fees, ["code"]),
    }

    def run_check(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        key_aliases = {key: f"key_{position}" for position, key in enumerate(keys, 1)}
        duplicates = find_duplicate_keys(df, "policy_ref", *keys).withColumnsRenamed(
            key_aliases
        )
        return duplicates.withColumn("check_name", F.lit(name))

    results = run_concurrently(
        spark, [partial(run_check, name, *check) for name, check in checks.items()]
    )
    return union_by_name(*results).select(
        "check_name", "policy_ref", "key_1", "key_2", "copies", "variants"
    )


def orphan_row_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows per relation that reports silently drop because their parent row is missing."""
    return union_by_name(
        *(
            count_orphans(*read_tables(spark, source, child, parent), *keys).selectExpr(
                f"'{name}' AS check_name", "*"
            )
            for name, (child, parent, keys) in RELATIONS.items()
        )
    )
