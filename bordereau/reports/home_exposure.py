"""Property location file for catastrophe reinsurers, built from the tables written by document ingestion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF
from bordereau.functions.money import MONEY
from bordereau.ingest.policy_load import CURRENT_CONTAINER, register_home_views
from bordereau.operators.codes import filter_not_in_code_list
from bordereau.operators.skew import salted_join
from bordereau.sources.catalog import publish_view
from bordereau.sources.scratch import materialize_sized
from bordereau.sources.tables import read_codes

PROPERTY_KEY = ["policy_ref", "property_id"]

# Columns to select from each detail table. These tables have one row per property.
_DETAIL_COLUMNS_BY_TABLE = {
    "Risks_Property_Address": (
        "State AS state",
        "County AS county",
        "Postalcode AS postal_code",
    ),
    "Risks_Property_PropertyRiskAttributes": (
        "YearBuilt AS year_built",
        "ConstructionType AS construction_type",
        "RoofType AS roof_type",
        "DistanceToCoast AS distance_to_coast",
        "TIV AS tiv",
    ),
    "Risks_Property_Premium": ("AnnualPremium AS annual_premium",),
}
_INPUT_TABLES = (
    "Policy",
    "Risks_Properties",
    *_DETAIL_COLUMNS_BY_TABLE,
    "Risks_Property_Coverages",
)


def get_in_force_properties(
    input_tables: dict[str, DataFrame], codes: DataFrame, as_of: date
) -> DataFrame:
    """Return the valid properties of active policies in force on ``as_of``, with their details and coverage limits."""
    policies = (
        filter_not_in_code_list(
            input_tables["Policy"], codes, "INACTIVE_STATUS", "PolicyStatus"
        )
        .where(f"EffectiveDate <= DATE'{as_of}' AND ExpirationDate > DATE'{as_of}'")
        .selectExpr("Policy_ref", "PolicyNumber AS policy_number")
    )
    valid_properties = input_tables["Risks_Properties"].where("Status = 'Valid'")
    properties = valid_properties.selectExpr(
        "Policy_ref AS policy_ref", "UnitId AS property_id"
    ).join(policies, "policy_ref")
    for table_name, columns in _DETAIL_COLUMNS_BY_TABLE.items():
        properties = properties.join(
            input_tables[table_name].selectExpr(*PROPERTY_KEY, *columns),
            PROPERTY_KEY,
            "left",
        )
    limits = (
        input_tables["Risks_Property_Coverages"]
        .where("Name IS NOT NULL")
        .groupBy(*PROPERTY_KEY)
        .agg(
            F.expr("max(`Limit`) FILTER (WHERE Name = 'CoverageA') AS dwelling_limit"),
            F.expr(f"CAST(sum(`Limit`) AS {MONEY}) AS total_limit"),
        )
    )
    return properties.join(limits, PROPERTY_KEY, "left")


def home_property_exposure(
    spark: SparkSession, source: str, tables: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish every in-force home property with construction, insured value, limits and its postal code's total value.

    ``tables`` is the target of ``ingest_policy_documents``. If omitted, the required tables are first
    loaded from ``source``.
    """
    view_names = register_home_views(
        spark, source, tables, CURRENT_CONTAINER, *_INPUT_TABLES
    )
    input_tables = {
        table_name: spark.table(view_name)
        for table_name, view_name in view_names.items()
    }
    properties = materialize_sized(
        get_in_force_properties(input_tables, read_codes(spark, source), as_of)
    )
    postal_code_key = ["state", "postal_code"]
    postal_code_totals = properties.groupBy(*postal_code_key).agg(
        F.expr(f"CAST(sum(tiv) AS {MONEY}) AS postal_tiv")
    )
    return publish_view(
        salted_join(properties, postal_code_totals, postal_code_key, null_safe=True),
        "home_property_exposure",
    )
