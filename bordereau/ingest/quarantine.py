"""Validate landed policy documents before loading and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.concurrency import run_concurrently
from bordereau.ingest.deliveries import parse_fields, read_deliveries
from bordereau.sources.scratch import new_scratch_path
from bordereau.sources.store import get_output_table

# Arrays whose elements must be objects, each mapped to an extra SQL check that returns a reject reason or NULL.
VALIDATED_ARRAYS = {
    "AgentCommission": "NULL",
    "Underwriting": "NULL",
    "Risks.Properties": "if(try_variant_get(element, '$.UnitId', 'string') IS NULL, 'missing_unit_id', NULL)",
}


def validate_deliveries(deliveries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted deliveries, and one error row per invalid body or array element with the offending text."""
    parsed_df = parse_fields(
        deliveries_df, *(path.split(".")[0] for path in VALIDATED_ARRAYS)
    )
    body_error_sql = (
        "array(('$' AS path, 0 AS position, fault AS reason, body AS offending_text))"
    )
    array_errors_sql = f"concat({', '.join(_element_errors_sql(*entry) for entry in VALIDATED_ARRAYS.items())})"
    errors_df = parsed_df.selectExpr(
        "landing_id",
        "policy_ref",
        f"inline(if(fault IS NULL, {array_errors_sql}, {body_error_sql}))",
    )
    return parsed_df.where("fault IS NULL").select(*deliveries_df.columns), errors_df


def _element_errors_sql(path: str, extra_check_sql: str) -> str:
    column, dot, nested_path = path.partition(".")
    elements_sql = f"coalesce(try_variant_get({column}, '${dot}{nested_path}', 'array<variant>'), array())"
    reason_sql = (
        f"if(try_cast(element AS struct<>) IS NULL, 'not_an_object', {extra_check_sql})"
    )
    validated_sql = f"transform({elements_sql}, (element, i) -> (i + 1 AS position, {reason_sql} AS reason, element AS value))"
    error_sql = f"('{path}' AS path, e.position AS position, e.reason AS reason, to_json(e.value) AS offending_text)"
    return f"transform(filter({validated_sql}, e -> e.reason IS NOT NULL), e -> {error_sql})"


def quarantine_invalid_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write invalid bodies and array elements, with location and reason, separately from the accepted deliveries."""
    target = target or new_scratch_path(spark, "screening")
    accepted_df, errors_df = validate_deliveries(read_deliveries(spark, source))
    accepted_table = get_output_table(spark, target, "accepted_deliveries")
    error_table = get_output_table(spark, target, "document_faults")
    run_concurrently(
        spark,
        [
            lambda: accepted_table.replace(accepted_df),
            lambda: error_table.replace(errors_df),
        ],
    )
    return error_table.read().select(
        "landing_id", "path", "position", "policy_ref", "reason"
    )
