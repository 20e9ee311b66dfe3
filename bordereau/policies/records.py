"""Nested records built from the flat tables, for document-oriented consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.money import MONEY
from bordereau.operators.nested import rebuild_structs
from bordereau.operators.ordering import get_latest_records
from bordereau.operators.skew import find_hot_keys, salted_join
from bordereau.sources.tables import read_tables

VEHICLE_RECORD_SCHEMA = f"""
    policy_ref string,
    unit_id string,
    policy struct<number: string, transaction: struct<number: int, type: string, status: string, remarks: string>>,
    garaging struct<city: string, postal_code: string>,
    coverages array<struct<name: string, annual_premium: {MONEY}>>
"""


def rebuild_nested_records(spark: SparkSession, source: str) -> DataFrame:
    """Build one nested record per insured vehicle, since one per policy would put an entire fleet in a single row."""
    versions, vehicles, coverage_lines = read_tables(
        spark, source, "policy_versions", "vehicles", "vehicle_coverages"
    )
    unit_key = ["policy_ref", "unit_id"]
    garaging_cols = ["postal_code", "city"]
    coverages = (
        coverage_lines.where("name IS NOT NULL")
        .groupBy(*unit_key, "name")
        .agg(F.expr("sum(annual_premium) AS annual_premium"))
        .groupBy(*unit_key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(name, annual_premium))) AS coverages"
            )
        )
    )
    vehicles_with_coverages = (
        get_latest_records(
            vehicles.where("unit_id IS NOT NULL").select(*unit_key, *garaging_cols),
            unit_key,
            garaging_cols,
        )
        .join(coverages, unit_key, "left")
        .withColumn("coverages", F.expr("coalesce(coverages, array())"))
    )
    policies = versions.selectExpr(
        "policy_ref",
        "policy_number",
        *(
            f"txn_{field} AS policy_transaction_{field}"
            for field in ("number", "type", "status")
        ),
    )
    flat_df = salted_join(
        vehicles_with_coverages,
        policies,
        ["policy_ref"],
        hot=find_hot_keys(vehicles, ["policy_ref"]),
    )
    return rebuild_structs(flat_df, VEHICLE_RECORD_SCHEMA)
