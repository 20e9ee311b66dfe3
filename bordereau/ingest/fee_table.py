"""Schema evolution of the fee table for the document format change that replaced ``IsOverride`` with ``IsProRated``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.json_values import json_elements
from bordereau.functions.money import MONEY
from bordereau.ingest.deliveries import (
    documents,
    get_latest_deliveries,
    read_deliveries,
    split_by_landing_date,
)
from bordereau.operators.merge import upsert
from bordereau.operators.nested import explode_with_ordinal, extract_variant_fields
from bordereau.operators.schema import conform_to_schema
from bordereau.sources.store import get_output_table

FEE_KEY = ("policy_ref", "container", "fee_id")

_FEE_SCHEMA = f"""
    container string, policy_ref string, fee_id int, code string, amount {MONEY},
    is_override boolean, is_prorated boolean, last_load int
"""


def extract_latest_fees(deliveries: DataFrame, **flag_fields: str) -> DataFrame:
    """Return the latest fee for each document and array position, with ``flag_fields`` as boolean columns."""
    fields = {"code": "fee.Code", "amount": ("fee.Amount", MONEY)}
    fields |= {name: (f"fee.{field}", "boolean") for name, field in flag_fields.items()}
    fees = explode_with_ordinal(
        documents(deliveries, "FeesAndTaxes"),
        json_elements("FeesAndTaxes"),
        "fee_id",
        "fee",
    )
    return get_latest_deliveries(
        extract_variant_fields(fees, **fields).select(*FEE_KEY, "landing_id", *fields),
        FEE_KEY,
    )


def upsert_with_new_columns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    format_change: date = date(2024, 11, 1),
) -> DataFrame:
    """Load the old-format fees, then upsert the new-format fees, which add one column and omit another.

    The omitted column keeps its existing values.
    """
    old_format_df, new_format_df = split_by_landing_date(
        read_deliveries(spark, source), format_change
    )
    table = get_output_table(spark, target, "fees")
    upsert(
        table,
        extract_latest_fees(old_format_df, is_override="IsOverride").withColumn(
            "last_load", F.lit(1)
        ),
        FEE_KEY,
    )
    upsert(
        table,
        extract_latest_fees(new_format_df, is_prorated="IsProRated").withColumn(
            "last_load", F.lit(2)
        ),
        FEE_KEY,
    )
    return conform_to_schema(table.read(), _FEE_SCHEMA)
