"""Submission metrics: field extraction accuracy for documents submitted by brokers."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import ensure_min_parallelism
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.json_values import json_as, json_length, json_text
from bordereau.ingest.deliveries import (
    documents,
    get_latest_deliveries,
    read_deliveries,
    split_by_landing_date,
)
from bordereau.ingest.layout import Layout, TableSpec, declare_fields
from bordereau.ingest.loader import (
    load_documents,
    load_new_deliveries,
    read_loaded,
    add_child_counts,
)
from bordereau.operators.merge import patch_rows, upsert
from bordereau.operators.nested import extract_variant_fields
from bordereau.operators.schema import align_types, normalize_nulls, drop_empty_columns
from bordereau.sources.landing import read_landing_folder
from bordereau.sources.scratch import materialize, new_scratch_path
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_table

# Fields extracted with high (green) or low (yellow) confidence, and the manually corrected subset of each.
DETAIL_ARRAYS = {
    "green": "total_green_fields_detailed",
    "yellow": "total_yellow_fields_detailed",
    "modified_green": "total_modified_green_fields_detailed",
    "modified_yellow": "total_modified_yellow_fields_detailed",
}
MANUAL_ARRAY = "manual_added_fields"
FIELD_ARRAYS = DETAIL_ARRAYS | {"manual": MANUAL_ARRAY}

SUBMISSION_FIELDS = declare_fields(
    text="document_type status reviewer.name reviewer.team archived_on engine_version",
    integer="page_count",
    number="processing_seconds",
    texts="tags",
)

SUBMISSION_LAYOUT = Layout(
    TableSpec("submissions", "", declare_fields(text="id") | SUBMISSION_FIELDS),
    (
        *(
            TableSpec(
                array_name,
                f"{array_name}[]",
                declare_fields(text="field value new_value", number="confidence"),
                f"{array_name}_Id",
                plain_column="value",
            )
            for array_name in DETAIL_ARRAYS.values()
        ),
        TableSpec(
            MANUAL_ARRAY,
            f"{MANUAL_ARRAY}[]",
            declare_fields(text=MANUAL_ARRAY),
            f"{MANUAL_ARRAY}_Id",
            plain_column=MANUAL_ARRAY,
        ),
    ),
    clean_values=True,
)

_COLUMN_BY_PATH = {path: path.replace(".", "_") for path in SUBMISSION_FIELDS}
_TOP_LEVEL_FIELDS = sorted({path.split(".")[0] for path in SUBMISSION_FIELDS})


def ingest_submission_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_cuts: Sequence[date] = (date(2025, 1, 1),),
) -> DataFrame:
    """Shred landed submission metrics into a parent table and five child tables, and upsert them.

    Processes deliveries that are new since the last load into ``target``, and starts a new batch at each date in
    ``load_cuts``. Returns the stored submissions with their child row counts.
    """
    target = target or new_scratch_path(spark, "submission_tables")
    load_new_deliveries(
        read_table(spark, source, "submission_documents"),
        SUBMISSION_LAYOUT,
        target,
        load_cuts,
    )
    return read_stored_submissions(spark, target)


def ingest_submission_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Upsert the landing file or folder ``source`` into the six submission tables."""
    target = target or new_scratch_path(spark, "submission_tables")
    deliveries_df = ensure_min_parallelism(
        read_landing_folder(spark, source, json_lines)
    )
    load_documents(deliveries_df, SUBMISSION_LAYOUT, target)
    return read_stored_submissions(spark, target)


def read_stored_submissions(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per stored submission, with the row counts of its five child tables."""
    read_submission_table = partial(read_loaded, spark, SUBMISSION_LAYOUT, target)
    submissions_df = read_submission_table(SUBMISSION_LAYOUT.root.name).selectExpr(
        "Policy_ref AS policy_ref",
        "document_type",
        "status",
        "page_count",
        "processing_seconds",
        "reviewer_team",
        "engine_version",
    )
    return add_child_counts(
        submissions_df,
        **{
            f"{kind}_rows": read_submission_table(array_name)
            for kind, array_name in FIELD_ARRAYS.items()
        },
    )


def patch_merge_submissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    new_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Upsert submissions landed on or after ``new_from`` into the stored ones, never overwriting a value with null."""
    fields = {
        "status": "status",
        "page_count": ("page_count", "int"),
        "reviewer_name": "reviewer.name",
        "reviewer_team": "reviewer.team",
        "engine_version": "engine_version",
    }
    table = get_output_table(spark, target, "patched_submissions")
    batches = split_by_landing_date(
        read_deliveries(spark, source, "submission_documents"), new_from
    )
    origin_flags_per_batch = (
        ("true AS in_stored", "boolean(NULL) AS in_new"),
        ("true AS in_new",),
    )
    for origin_flags, deliveries_df in zip(origin_flags_per_batch, batches):
        extracted_df = normalize_nulls(
            extract_variant_fields(
                documents(deliveries_df, *_TOP_LEVEL_FIELDS), **fields
            ),
            list(fields),
        )
        latest_df = get_latest_deliveries(
            extracted_df.select("policy_ref", "landing_id", *fields)
        )
        upsert(
            table, latest_df.selectExpr("*", *origin_flags), ["policy_ref"], patch_rows
        )
    origin_sql = "CASE WHEN in_stored AND in_new THEN 'both' WHEN in_new THEN 'new' ELSE 'stored' END AS origin"
    return table.read().selectExpr("policy_ref", origin_sql, *fields)


def clean_submission_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace NaN, infinities and empty arrays with null, drop all-null columns and write the cleaned submissions.

    Returns the number of missing, nullified and retained values per load month and column.
    """
    columns = list(_COLUMN_BY_PATH.values())
    submissions_df = documents(
        read_deliveries(spark, source, "submission_documents"), *_TOP_LEVEL_FIELDS
    ).select(
        "landing_id",
        "policy_ref",
        truncate_to_month("landed_at").alias("load_month"),
        F.struct(
            *(
                F.isnull(json_text(path)).alias(name)
                for path, name in _COLUMN_BY_PATH.items()
            )
        ).alias("missing"),
        *(
            F.when(~json_length(path).eqNullSafe(0), json_text(path)).alias(name)
            for path, name in _COLUMN_BY_PATH.items()
        ),
    )
    finite_df = submissions_df.replace(
        ["Infinity", "-Infinity"], None, "processing_seconds"
    )
    cleaned_df = materialize(normalize_nulls(finite_df, columns))

    column_types = {
        _COLUMN_BY_PATH[path]: data_type
        for path, data_type in SUBMISSION_FIELDS.items()
    }
    output_df = align_types(
        drop_empty_columns(cleaned_df.drop("missing")), column_types
    )
    get_output_table(spark, target, "clean_submissions").replace(output_df)

    count_exprs = (
        f"""struct('{path}' AS column_name, count_if(missing.{name}) AS missing,
                   count_if({name} IS NULL AND NOT missing.{name}) AS cleaned, count({name}) AS kept)"""
        for path, name in _COLUMN_BY_PATH.items()
    )
    return (
        cleaned_df.groupBy("load_month")
        .agg(F.expr(f"array({', '.join(count_exprs)}) AS columns"))
        .selectExpr("load_month", "inline(columns)")
        .withColumn("dropped", F.expr("kept = 0"))
    )


def submission_field_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Return each extracted field's correction rate by confidence class, and how often it was added manually.

    Only the latest delivery of each submission is used, and a field counts at most once per array.
    """
    field_names_by_kind = {
        kind: json_as(array_name, "array<struct<field:string>>")["field"]
        for kind, array_name in DETAIL_ARRAYS.items()
    }
    field_names_by_kind["manual"] = json_as(MANUAL_ARRAY, "array<string>")
    submissions_df = documents(
        read_deliveries(spark, source, "submission_documents"), *FIELD_ARRAYS.values()
    ).select(
        "policy_ref",
        "landing_id",
        *(
            F.array_distinct(field_names).alias(kind)
            for kind, field_names in field_names_by_kind.items()
        ),
    )
    return (
        get_latest_deliveries(submissions_df)
        .unpivot([], list(field_names_by_kind), "kind", "fields")
        .selectExpr("kind", "explode(fields) AS field")
        .where("field IS NOT NULL")
        .groupBy("field")
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}")
                for kind in field_names_by_kind
            )
        )
        .selectExpr(
            "*",
            "try_divide(modified_green, green) AS green_error_rate",
            "try_divide(modified_yellow, yellow) AS yellow_error_rate",
        )
    )
