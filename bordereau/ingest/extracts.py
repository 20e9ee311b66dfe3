"""Flat extracts built directly from landed policy documents, with one set of rows per valid delivery.

Each extract is a single pass with no grouping: values are only combined or deduplicated within a document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.coercion import LEADING_DATE
from bordereau.functions.json_values import (
    is_nonempty_object,
    is_json_object,
    json_as,
    json_elements,
    json_length,
    json_text,
)
from bordereau.functions.money import MONEY
from bordereau.ingest.deliveries import documents, parse_fields, read_deliveries
from bordereau.operators.nested import (
    explode_arrays,
    flatten_structs,
    explode_with_ordinal,
    extract_variant_fields,
)
from bordereau.operators.schema import align_types, conform_to_schema
from bordereau.sources.landing import read_landing_folder

DELIVERY_KEY = ("landing_id", "policy_ref")

_INSURED_SCHEMA = """struct<
    FirstName: string, MiddleName: string, LastName: string, Suffix: string, DisplayName: string,
    Address: struct<Street: string, PoBox: string, City: string, County: string, State: string,
                    Postalcode: string>,
    CreditScore: struct<Score: string>,
    BusinessInfo: struct<BusinessName: string, YearsInBusiness: string>>"""

# Column name -> (document section, JSON path within the section, target type).
_SCHEMA_DRIFT_FIELDS = {
    "endorsement_count": ("PolicyRiskAttributes", "$.EndorsementCount", "bigint"),
    "current_balance": ("PolicyRiskAttributes", "$.CurrentPolicyBalance", "double"),
    "is_non_renewal": ("PolicyRiskAttributes", "$.IsNonRenewal", "boolean"),
    "inception_date": ("PolicyRiskAttributes", "$.OriginalInceptionDate", "date"),
    "last_updated_on": ("Audit", "$.LastUpdatedOn", "timestamp_ntz"),
    "fee_status": (
        "TransactionFeesAndTaxes",
        "$[0].ProductFeesAndTaxes.Status",
        "string",
    ),
}

_SUMMARY_SCHEMA = f"""
    container string, landing_month date, policy_ref string, policy_number string, last_name string,
    annual_premium {MONEY}, properties int
"""


def _read_valid_documents(spark: SparkSession, source: str, *fields: str) -> DataFrame:
    return documents(read_deliveries(spark, source), *fields).drop("body")


def landed_policy_headlines(spark: SparkSession, source: str) -> DataFrame:
    """Return one typed summary row per document in the files under ``source/container=.../landing_month=...``."""
    summary_df = extract_variant_fields(
        parse_fields(
            read_landing_folder(spark, source),
            "PolicyNumber",
            "InsuredAccount",
            "TotalPremium",
            "Risks",
        ),
        policy_number="PolicyNumber",
        last_name="InsuredAccount.LastName",
        annual_premium=("TotalPremium.AnnualPremium", MONEY),
    )
    return conform_to_schema(
        summary_df.withColumn("properties", json_length("Risks.Properties")),
        _SUMMARY_SCHEMA,
    )


def flatten_insured_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Flatten each document's insured account into a fixed set of columns named by path, excluding arrays."""
    nested_df = (
        _read_valid_documents(spark, source, "InsuredAccount")
        .where(is_nonempty_object("InsuredAccount"))
        .withColumn("insured", json_as("InsuredAccount", _INSURED_SCHEMA))
        .select(*DELIVERY_KEY, "insured.*")
    )
    flat_df = align_types(
        flatten_structs(nested_df),
        {"CreditScore_Score": "int", "BusinessInfo_YearsInBusiness": "int"},
    )
    return flat_df.toDF(*(name.lower() for name in flat_df.columns))


def shred_payplan_installments(spark: SparkSession, source: str) -> DataFrame:
    """Explode pay plans and their installments, keyed by both ordinals. A parent with no children keeps one row."""
    documents_df = _read_valid_documents(spark, source, "Payplan")
    plans = explode_with_ordinal(
        documents_df,
        json_elements("Payplan"),
        "payplan_id",
        "plan",
        keep_childless=True,
    )
    installments = explode_with_ordinal(
        plans,
        json_elements("plan.Installments"),
        "installment_id",
        "installment",
        keep_childless=True,
    )
    fields = {
        "description": "plan.PPDescription",
        "is_selected": ("plan.IsSelected", "boolean"),
        "down_payment": ("plan.DownPaymentAmount", MONEY),
        "due_date": ("installment.Date", LEADING_DATE),
        "amount": ("installment.DownPay", MONEY),
    }
    return extract_variant_fields(installments, **fields).selectExpr(
        *DELIVERY_KEY,
        "coalesce(payplan_id, 1) AS payplan_id",
        "installment_id",
        *fields,
    )


def shred_mixed_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Explode the agency and agent arrays, whose elements can be either objects or scalars."""
    array_exprs = (
        f"('{parent}' AS parent, '{child}' AS child, try_variant_get({parent}, '$.{child}') AS elements)"
        for parent in ("Agency", "Agent")
        for child in ("Communications", "Reference", "Products")
    )
    arrays_df = _read_valid_documents(spark, source, "Agency", "Agent").selectExpr(
        *DELIVERY_KEY, f"inline(array({', '.join(array_exprs)}))"
    )
    elements_df = explode_with_ordinal(
        arrays_df, json_elements("elements"), "element_id", "element"
    )
    return elements_df.withColumn("is_object", is_json_object("element")).select(
        *DELIVERY_KEY,
        "parent",
        "child",
        "element_id",
        "is_object",
        json_text("element.Type").alias("type"),
        F.when(F.col("is_object"), json_text("element.Value"))
        .otherwise(json_text("element"))
        .alias("value"),
    )


def shred_scalar_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Explode extra emails and underwriter products into keyed rows. An underwriter with no products gets element 0."""
    arrays_df = (
        _read_valid_documents(spark, source, "ExtraEmails", "UnderWriter")
        .withColumns(
            {
                "has_underwriter": is_nonempty_object("UnderWriter"),
                "ExtraEmails": json_as("ExtraEmails", "array<string>"),
                "UnderWriter_Products": json_as(
                    "UnderWriter.Products", "array<string>"
                ),
            }
        )
        .unpivot(
            [*DELIVERY_KEY, "has_underwriter"],
            ["ExtraEmails", "UnderWriter_Products"],
            "child",
            "elements",
        )
    )
    return (
        explode_with_ordinal(
            arrays_df, "elements", "element_id", "value", keep_childless=True
        )
        .where(
            "element_id IS NOT NULL OR child = 'UnderWriter_Products' AND has_underwriter"
        )
        .selectExpr(
            *DELIVERY_KEY, "child", "coalesce(element_id, 0) AS element_id", "value"
        )
    )


def shred_property_coverages(spark: SparkSession, source: str) -> DataFrame:
    """Return the coverages of each insured property, keyed by unit id, with the property's location and hazards.

    Properties and coverages are deduplicated by key, keeping the last occurrence.
    """
    units = _read_valid_documents(spark, source, "Risks").withColumn(
        "units", json_elements("Risks.Properties")
    )
    properties = extract_variant_fields(
        _explode_and_deduplicate(units, "units", "UnitId", "unit"),
        property_id="unit.UnitId",
        annual_premium=("unit.Premium.AnnualPremium", MONEY),
        postal_code="unit.Address.Postalcode",
        tiv=("unit.PropertyRiskAttributes.TIV", MONEY),
    )
    property_details = properties.where("property_id IS NOT NULL").withColumns(
        {
            "dogs": F.zeroifnull(json_length("unit.PropertyRiskAttributes.DogDetails")),
            "golf_carts": F.zeroifnull(
                json_length("unit.PropertyRiskAttributes.GolfCartDetails")
            ),
            "coverages": F.coalesce(
                json_elements("unit.Coverages"), F.expr("array(CAST(NULL AS variant))")
            ),
        }
    )
    return extract_variant_fields(
        _explode_and_deduplicate(property_details, "coverages", "Name", "coverage"),
        coverage_name="coverage.Name",
        coverage_limit=("coverage.Limit", MONEY),
    ).select(
        *DELIVERY_KEY,
        "property_id",
        "coverage_name",
        "coverage_limit",
        "annual_premium",
        "postal_code",
        "tiv",
        "dogs",
        "golf_carts",
    )


def _explode_and_deduplicate(
    df: DataFrame, array_col: str, key_field: str, output_col: str
) -> DataFrame:
    """Explode an array of variants, keeping the last element for each value of ``key_field``."""

    def build_sort_key(value: Column, index: Column) -> Column:
        return F.struct(
            F.try_variant_get(value, f"$.{key_field}", "string").alias("key"),
            index.alias("index"),
        )

    is_last_for_key = (
        "i + 1 = array_size(_places) OR NOT (place.key <=> get(_places, i + 1).key)"
    )
    deduplicated_sql = f"transform(filter(_places, (place, i) -> {is_last_for_key}), place -> {array_col}[place.index])"
    with_sort_keys = df.withColumn(
        "_places", F.sort_array(F.transform(array_col, build_sort_key))
    )
    return with_sort_keys.withColumn(
        output_col, F.expr(f"explode({deduplicated_sql})")
    ).drop("_places")


def expand_sibling_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Return one flat row for each combination of a document's forms, prior claims and joint holders."""
    arrays_df = _read_valid_documents(
        spark, source, "Forms", "Claims", "JointPolicyHolders"
    ).select(
        *DELIVERY_KEY,
        json_as("Forms", "array<struct<Code:string>>").alias("form"),
        json_as("Claims", "array<struct<Cause:string,Amount:string>>").alias("claim"),
        json_as(
            "JointPolicyHolders",
            "array<struct<FirstName:string,Age:struct<Value:string>>>",
        ).alias("holder"),
    )
    flat_df = flatten_structs(explode_arrays(arrays_df)).selectExpr(
        *DELIVERY_KEY,
        "form_Code AS form_code",
        "claim_Cause AS claim_cause",
        "claim_Amount AS claim_amount",
        "holder_FirstName AS holder_first_name",
        "holder_Age_Value AS holder_age",
    )
    return align_types(flat_df, {"claim_amount": MONEY, "holder_age": "int"})


def align_drifted_types(spark: SparkSession, source: str) -> DataFrame:
    """Coerce the document fields whose JSON types drift to their target types, without failing on invalid values."""
    sections = sorted({section for section, _, _ in _SCHEMA_DRIFT_FIELDS.values()})
    # Read as strings: coercion depends on the raw text, and a variant would render the number 1.0 as 1.
    raw_df = documents(
        read_deliveries(spark, source), *sections, as_type="string"
    ).select(
        *DELIVERY_KEY,
        *(
            F.get_json_object(section, path).alias(name)
            for name, (section, path, _) in _SCHEMA_DRIFT_FIELDS.items()
        ),
    )
    typed_df = align_types(
        raw_df,
        {name: data_type for name, (_, _, data_type) in _SCHEMA_DRIFT_FIELDS.items()},
    )
    return typed_df.fillna({"fee_status": ""})
