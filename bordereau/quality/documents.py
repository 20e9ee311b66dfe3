"""Schema drift detection and text search for landed JSON documents with no known schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.ingest.deliveries import documents, read_deliveries
from bordereau.operators.joins import union_by_name
from bordereau.sources.paths import input_bytes
from bordereau.sources.scratch import materialize_sized

LEVELS_PER_PASS = 8

# Compressed input bytes per traversal task. One megabyte can hold a million JSON values.
WALK_BYTES_SETTING = "spark.bordereau.walkBytes"
DEFAULT_WALK_BYTES = 1024 * 1024
# Past this limit, tasks get larger instead of more numerous and spill to disk as needed.
MAX_WALK_TASKS = 2**16

# Field names can contain dots, so a path can appear in two passes, but only if it has at least this many separators.
_IS_LONG_PATH = f"octet_length(path) - octet_length(replace(replace(path, '.'), '[')) >= {LEVELS_PER_PASS}"

# Detect objects and arrays with casts, because schema_of_variant would traverse their entire contents.
_JSON_TYPE_SQL = """
    CASE WHEN pos IS NULL THEN NULL
         WHEN try_cast(value AS struct<>) IS NOT NULL THEN 'object'
         WHEN try_cast(value AS array<struct<>>) IS NOT NULL THEN 'array'
         ELSE CASE schema_of_variant(value) WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                            WHEN 'VOID' THEN 'null' ELSE 'number' END END
"""


def aggregate_json_values(
    accepted: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    containing: str | None = None,
) -> DataFrame:
    """Group all JSON values nested in ``body``, at any depth, by ``keys`` and compute ``agg_exprs``; both are SQL.

    Each value has its delivery's other columns, a ``json_type`` and a dot-separated ``path`` in which ``[]`` marks an
    array element. If ``containing`` is set, only strings that contain that text are included.

    Each pass expands several levels and materializes only its aggregates, so a group has one row per pass it appears
    in. If unexpanded objects or arrays remain, the pass is recomputed to materialize them as input for the next one.
    ``accepted`` must have a ``landing_id`` column.
    """
    passthrough_cols = accepted.drop("body").columns
    pass_results = []
    is_match = F.lit(True) if containing is None else F.col("text").contains(containing)
    containers = _repartition_by_input_size(accepted).selectExpr(
        *passthrough_cols, "string(NULL) AS path", "parse_json(body) AS container"
    )
    while True:
        values = _expand_json_levels(containers, passthrough_cols, is_match)
        grouped = values.groupBy("wanted", *map(F.expr, keys))
        agg_df = materialize_sized(
            grouped.agg(
                F.expr("any(unopened IS NOT NULL) AS goes_on"), *map(F.expr, agg_exprs)
            )
        )
        pass_results.append(agg_df.where("wanted").drop("wanted", "goes_on"))
        if agg_df.where("goes_on").isEmpty():
            return union_by_name(*pass_results)
        unexpanded = values.where("unopened IS NOT NULL")
        containers = _repartition_by_input_size(
            materialize_sized(
                unexpanded.selectExpr(
                    *passthrough_cols, "path", "unopened AS container"
                )
            )
        )


def _repartition_by_input_size(rows: DataFrame) -> DataFrame:
    """Repartition by ``landing_id``, scaling the partition count with the input size to keep task size stable.

    To count distinct deliveries, a task holds state for every path of each delivery it processes. No delivery spans
    partitions, so only the resulting counts need to be shuffled.
    """
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    bytes_per_task = int(spark.conf.get(WALK_BYTES_SETTING, str(DEFAULT_WALK_BYTES)))
    num_tasks = (
        min(size_bytes // bytes_per_task, MAX_WALK_TASKS)
        if size_bytes
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism), "landing_id"
    )


def _expand_json_levels(
    containers: DataFrame, passthrough_cols: list[str], is_match: Column
) -> DataFrame:
    """Flatten the next ``LEVELS_PER_PASS`` levels, returning objects and arrays at the last level in ``unopened``.

    Each intermediate row follows one branch and records the nodes along it. To avoid duplicates, an object or array
    is emitted only by the row of its first descendant.
    """
    children = containers.sparkSession.tvf.variant_explode_outer(
        F.col("container").outer()
    )
    df = containers.selectExpr("*", "0 AS first_unreported")
    step_cols = []
    for level in range(LEVELS_PER_PASS):
        path_sql = "nvl2(key, concat_ws('.', path, key), path || '[]')"
        exploded_df = df.lateralJoin(children).withColumns(
            {
                "path": F.expr(f"nvl2(pos, {path_sql}, NULL)"),
                "json_type": F.expr(_JSON_TYPE_SQL),
            }
        )
        df = exploded_df.selectExpr(
            *passthrough_cols,
            *step_cols,
            "path",
            f"if(pos > 0, {level}, first_unreported) AS first_unreported",
            "if(json_type IN ('object', 'array'), value, NULL) AS container",
            f"(path, json_type, if(json_type = 'string', string(value), NULL) AS text) AS step_{level}",
        )
        step_cols.append(f"step_{level}")
    return (
        df.selectExpr(
            "*", f"posexplode(array({', '.join(step_cols)})) AS (level, step)"
        )
        .where("level >= first_unreported AND step.json_type IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "step.*",
            f"if(level = {LEVELS_PER_PASS - 1}, container, NULL) AS unopened",
        )
        .withColumn("wanted", is_match)
        .where("wanted OR unopened IS NOT NULL")
        .drop("text")
    )


def document_schema_drift(
    spark: SparkSession, source: str, table: str = "policy_documents"
) -> DataFrame:
    """List every path and JSON type in the landed documents, with when each was first and last seen."""
    accepted = documents(read_deliveries(spark, source, table)).select(
        "landing_id", "landed_at", "body"
    )
    partial_counts = aggregate_json_values(
        accepted,
        ["path", "json_type", f"if({_IS_LONG_PATH}, landing_id, NULL) AS delivery"],
        [
            "count(*) AS occurrences",
            "count(DISTINCT landing_id) AS deliveries",
            "min(landed_at) AS first_seen",
            "max(landed_at) AS last_seen",
        ],
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr(
            "sum(if(delivery IS NULL, deliveries, 0)) + count(DISTINCT delivery) AS deliveries"
        ),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )


def find_text_in_documents(
    spark: SparkSession,
    source: str,
    text: str = "FASTFEE",
    table: str = "policy_documents",
) -> DataFrame:
    """Find every path in the landed documents whose value contains ``text``, to trace a value in the wrong field."""
    # A match appears in the raw body either literally or escaped, so skip parsing bodies with no match or backslash.
    candidates = read_deliveries(spark, source, table).where(
        F.col("body").contains(text) | F.col("body").contains("\\")
    )
    accepted = documents(candidates).select("landing_id", "policy_ref", "body")
    group_cols = ["landing_id", "path", "policy_ref"]
    partial_counts = aggregate_json_values(
        accepted, group_cols, ["count(*) AS hits"], containing=text
    )
    return partial_counts.groupBy(*group_cols).agg(F.expr("sum(hits) AS hits"))
