"""Schema evolution for stored tables: promote undeclared JSON fields to typed columns and backfill them."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.json_values import json_as, json_elements, json_text
from bordereau.functions.money import MONEY
from bordereau.ingest.deliveries import (
    documents,
    read_deliveries,
    split_by_landing_date,
)
from bordereau.ingest.members import (
    UNDECLARED_FIELDS_COLUMN,
    FieldSpec,
    add_field_columns,
    get_declared_fields,
    promote_declared_fields,
)
from bordereau.operators.merge import keep_greatest, merge_distinct
from bordereau.operators.nested import explode_with_ordinal
from bordereau.operators.ordering import get_latest_records
from bordereau.sources.scratch import staged
from bordereau.sources.store import StoredTable, get_output_table

PROPERTY_KEY = ("policy_ref", "container", "property_id")

INITIAL_FIELDS = {
    "year_built": FieldSpec("YearBuilt", "int"),
    "tiv": FieldSpec("TIV", MONEY),
}
BACKFILL_FIELDS = {
    "roof_type": FieldSpec("RoofType", "string"),
    "distance_to_coast": FieldSpec("DistanceToCoast", "double"),
    "protection_class": FieldSpec("ProtectionClass.Protected", "int"),
}


def get_latest_property_attributes(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest risk attributes for each property as a map of undeclared fields."""
    units_df = explode_with_ordinal(
        documents(deliveries_df, "Risks"),
        json_elements("Risks.Properties"),
        "position",
        "unit",
    )
    attributes_df = units_df.withColumns(
        {
            "property_id": json_text("unit.UnitId"),
            UNDECLARED_FIELDS_COLUMN: json_as(
                "unit.PropertyRiskAttributes", "map<string,string>"
            ),
        }
    )
    order_cols = ("landing_id", "position")
    keyed_df = attributes_df.where("property_id IS NOT NULL").select(
        *PROPERTY_KEY, UNDECLARED_FIELDS_COLUMN, *order_cols
    )
    return get_latest_records(keyed_df, PROPERTY_KEY, order_cols).drop(*order_cols)


def backfill_new_columns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    declared_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Load property risk attributes in two batches, adding and backfilling three columns in between.

    Deliveries that landed before ``declared_from`` are stored with year built and insured value as the only typed
    attributes. Roof type, distance to coast and protection class are then backfilled from the stored table, and the
    remaining deliveries are upserted.
    """
    table = get_output_table(spark, target, "property_attributes")
    loads = zip(
        split_by_landing_date(read_deliveries(spark, source), declared_from),
        (INITIAL_FIELDS, BACKFILL_FIELDS),
    )
    for load_number, (deliveries_df, field_specs) in enumerate(loads, 1):
        batch_df = get_latest_property_attributes(deliveries_df).withColumn(
            "last_load", F.lit(load_number)
        )
        table.create_if_missing(batch_df.schema)
        add_field_columns(table, field_specs)
        with staged(
            promote_declared_fields(batch_df, get_declared_fields(table))
        ) as typed_df:
            merge_distinct(table, typed_df, PROPERTY_KEY, keep_greatest("last_load"))
    return table.read().select(
        "container",
        "policy_ref",
        "property_id",
        *INITIAL_FIELDS,
        *BACKFILL_FIELDS,
        "last_load",
    )


def declare_stored_members(
    spark: SparkSession, source: str, members: Sequence[str] = ()
) -> DataFrame:
    """Promote JSON fields of the stored table at ``source`` to typed columns and backfill them.

    Each entry in ``members`` has the form ``column=Path.To.Field:type``.
    """
    field_specs = {}
    for declaration in members:
        if not (match := re.fullmatch(r"(\w+)=([^:]+):(.+)", declaration)):
            raise ValueError(f"{declaration!r} is not of the form column=path:type")
        field_specs[match[1]] = FieldSpec(match[2], match[3])
    table = StoredTable(spark, source)
    add_field_columns(table, field_specs)
    return table.read()
