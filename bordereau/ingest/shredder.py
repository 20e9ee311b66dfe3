"""Shred documents into rows for all of their tables in a single pass.

All rows share one schema: a table index, a key and a map of the row's fields as strings. Each body is therefore
shredded once, and one aggregation finds the latest delivery per key regardless of how many tables the layout has. The
shuffle carries the raw document text, with only the id extracted: parsed documents compress less well, and shredded
rows would repeat the key and be several times larger.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.functions.coercion import coerce
from bordereau.ingest.deliveries import parse_bodies, parse_fields
from bordereau.ingest.layout import Layout, TableNode, TableSpec
from bordereau.operators.ordering import get_latest_records
from bordereau.operators.skew import MAX_HOT_KEYS, HotKeys
from bordereau.sources.paths import get_max_partition_bytes

# Each task writes one file per table, so less JSON than this per task would produce too many small files.
_MIN_TASK_BYTES = 2 * 1024 * 1024
# Even an empty body produces rows.
_MIN_BODY_BYTES = 512
_SAMPLES_PER_TASK = 64
_POLICY_REF_HASH = "xxhash64(policy_ref)"

# Rejected documents have no ``policy_ref``; fall back to ``landing_id`` so they do not all hash to one partition.
_PARTITION_KEY_SQL = "xxhash64(coalesce(policy_ref, string(landing_id))) AS route"
_DELIVERY_COLUMNS = ("landing_id", "route", "policy_ref", "fault", "rejected_body")
_STRING_MAP_TYPE = "map<string,string>"
_VARIANT_MAP_TYPE = "map<string,variant>"

_RULES_SCHEMA = """array<struct<
    path: string, repeats: boolean, plain_column: string, placeholder: int, placeholder_if_empty: boolean,
    keyed_by_position: boolean, key_member: string, key_is_integer: boolean, keyless_fault: string>>"""

# A non-array value produces a row only if it is a non-empty object, or a scalar that its table accepts.
_POSITION_SQL = "if(rule.repeats OR cardinality(members) > 0 OR plain IS NOT NULL, slot + 1, NULL) AS position"
_ROW_FILTER_SQL = """
    fault IS NOT NULL OR position IS NOT NULL
    OR rule.placeholder IS NOT NULL AND (rule.placeholder_if_empty OR is_absent)
"""
_REJECT_REASON_SQL = """
    CASE WHEN fault IS NOT NULL OR position IS NULL THEN fault
         WHEN members IS NULL AND rule.plain_column IS NULL THEN 'not_an_object'
         WHEN member_key IS NULL THEN rule.keyless_fault END
"""

# Output column expressions for valid and quarantined rows.
_VALID_ROW_EXPRS = {
    "table_index": "table_index",
    "parent_key": "parent_key",
    "position_key": "if(rule.keyed_by_position, coalesce(position, rule.placeholder), NULL)",
    "member_key": "if(rule.key_is_integer, string(integer_key), member_key)",
    "ordinal": "coalesce(position, rule.placeholder)",
    "members": "if(members IS NULL AND plain IS NOT NULL, map(rule.plain_column, plain), members)",
}
_QUARANTINE_ROW_EXPRS = {
    "table_index": "quarantine_index",
    "member_key": "concat_ws(' ', landing_id, rule.path, parent_position, position)",
    "members": """map('path', rule.path, 'reason', fault,
                      'position', string(nvl2(policy_ref, position, 0)),
                      'offending_text', nvl2(policy_ref, plain, rejected_body))""",
}


def shred(deliveries_df: DataFrame, layout: Layout) -> list[DataFrame]:
    """Return the latest ``members`` and ``landing_id`` per table and key, with rejects as quarantine table rows.

    ``table_index`` is an index into ``layout.stored_tables``. A key is ``policy_ref`` plus whichever of
    ``parent_key``, ``ordinal`` and ``member_key`` the table uses. Nested values are JSON strings.

    Hot keys (documents delivered too often for one task), if any, are returned in a second DataFrame. They are shredded
    in their input partitions and partially aggregated before the shuffle. In both DataFrames, each partition is sorted
    by ``table_index``.
    """
    deliveries_df = deliveries_df.select("landing_id", "body")
    num_partitions, hot_keys = _plan_partitions(deliveries_df)
    keyed_df = parse_fields(deliveries_df)
    regular_df = (
        keyed_df.where(~hot_keys.matches())
        .selectExpr("landing_id", "body", _PARTITION_KEY_SQL)
        .repartition(num_partitions, "route")
    )
    skewed_df = keyed_df.where(hot_keys.matches()).selectExpr(
        "landing_id", "body", _PARTITION_KEY_SQL
    )
    return [
        _shred_latest_rows(df, layout)
        for df in ([regular_df, skewed_df] if hot_keys else [regular_df])
    ]


def _plan_partitions(deliveries_df: DataFrame) -> tuple[int, HotKeys]:
    """Return the partition count that gives each task at most one file split of JSON, and the hot keys.

    A key is hot if its deliveries exceed a quarter of a split. Both are estimated from a sample weighted by body size,
    and affect only performance, not results.
    """
    spark = deliveries_df.sparkSession
    max_partition_bytes = get_max_partition_bytes(spark)
    sample_interval = math.ceil(max_partition_bytes / _SAMPLES_PER_TASK)
    body_size_sql = f"greatest(octet_length(body), {_MIN_BODY_BYTES})"
    size_estimates = (
        parse_fields(
            deliveries_df.where(
                f"pmod(xxhash64(landing_id), {sample_interval}) < {body_size_sql}"
            )
        )
        .rollup("policy_ref")
        .agg(
            F.sum(F.expr(f"greatest({body_size_sql}, {sample_interval})")).alias(
                "bytes"
            ),
            F.grouping("policy_ref").alias("is_total"),
        )
        .where(
            f"is_total = 1 OR policy_ref IS NOT NULL AND bytes > {max_partition_bytes // 4}"
        )
        .orderBy(F.desc("is_total"), F.desc("bytes"))
        .selectExpr(f"{_POLICY_REF_HASH} AS hash", "bytes")
        .take(1 + MAX_HOT_KEYS)
    )
    if not size_estimates:
        return 1, HotKeys()
    total_row, *hot_key_rows = size_estimates
    remaining_bytes = total_row.bytes - sum(row.bytes for row in hot_key_rows)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, remaining_bytes // _MIN_TASK_BYTES
    )
    return max(
        math.ceil(remaining_bytes / max_partition_bytes), min_partitions, 1
    ), HotKeys(_POLICY_REF_HASH, tuple(row.hash for row in hot_key_rows))


def _shred_latest_rows(deliveries_df: DataFrame, layout: Layout) -> DataFrame:
    parsed_df = parse_bodies(deliveries_df).selectExpr(
        "* EXCEPT (body)", "nvl2(fault, body, NULL) AS rejected_body"
    )
    items_df = (
        parsed_df.selectExpr(
            *_DELIVERY_COLUMNS, f"inline({_table_items_array_sql(layout)})"
        )
        .where("fault IS NULL OR table_index = 0")
        .withColumns(
            {
                "rule": F.get(_build_rules_literal(layout), "table_index"),
                "is_absent": F.isnull("items"),
            }
        )
        .selectExpr("* EXCEPT (items)", "posexplode_outer(items) AS (slot, item)")
        .selectExpr("* EXCEPT (item)", "item.*")
    )
    shredded_df = (
        items_df.selectExpr(
            "*", _POSITION_SQL, "members[rule.key_member] AS member_key"
        )
        .where(_ROW_FILTER_SQL)
        .withColumns(
            {
                "fault": F.expr(_REJECT_REASON_SQL),
                "integer_key": coerce("member_key", "int"),
                "quarantine_index": F.lit(len(layout.tables)),
            }
        )
        .selectExpr(
            "policy_ref",
            "route",
            "struct(landing_id, parent_position, position) AS arrival",
            *(
                f"if(fault IS NULL, {sql}, {_QUARANTINE_ROW_EXPRS.get(name, 'NULL')}) AS {name}"
                for name, sql in _VALID_ROW_EXPRS.items()
            ),
        )
    )
    # The aggregation sorts by its keys, so putting ``table_index`` first avoids a second sort when writing by table.
    # ``route`` does not change the grouping; it lets Spark reuse the existing partitioning and skip another shuffle.
    dedup_keys = [
        "table_index",
        "policy_ref",
        "route",
        "parent_key",
        "position_key",
        "member_key",
    ]
    latest_df = get_latest_records(shredded_df, dedup_keys, ["arrival"])
    return latest_df.selectExpr(
        "* EXCEPT (arrival, route, position_key)", "arrival.landing_id"
    )


def _build_rules_literal(layout: Layout) -> Column:
    """Build a single array literal holding the shredding rules for each table."""

    def build_rule(node: TableNode) -> dict:
        table = node.table
        return {
            "path": node.full_path.removesuffix("[]") or "$",
            "repeats": table.repeats,
            "plain_column": table.plain_column,
            "placeholder": table.placeholder,
            "placeholder_if_empty": table.placeholder_if_empty,
            "keyed_by_position": table.ordinal in node.keys,
            "key_member": table.key_member,
            "key_is_integer": table.columns.get(table.key_member) == "int",
            "keyless_fault": table.keyless_fault,
        }

    return F.from_json(
        F.lit(json.dumps([build_rule(node) for node in layout.tables])), _RULES_SCHEMA
    )


def _table_items_array_sql(layout: Layout) -> str:
    """Build SQL for an array of a document's ``items``, with one entry per table and parent row."""

    def child_entries_sql(
        parent: TableSpec | None, map_sql: str, position_sql: str, key_sql: str
    ) -> str:
        entries = (
            f"({index} AS table_index, int({position_sql}) AS parent_position, string({key_sql}) AS parent_key, "
            f"{_table_items_sql(node.table, map_sql, layout.split_off(node))} AS items)"
            for index, node in enumerate(layout.tables)
            if node.parent is parent
        )
        return f"array({', '.join(entries)})"

    def per_parent_entries_sql(parent: TableSpec) -> str:
        key_sql = (
            f"string(parent['{parent.key_member}'])" if parent.key_member else "i + 1"
        )
        entries_sql = f"if(cardinality(parent) > 0 AND {key_sql} IS NOT NULL, {child_entries_sql(parent, 'parent', 'i + 1', key_sql)}, array())"
        return f"flatten(transform(coalesce({_read(parent, 'doc', _VARIANT_MAP_TYPE)}, array()), (parent, i) -> {entries_sql}))"

    nested_arrays = [
        per_parent_entries_sql(table)
        for table in layout.sections
        if any(node.parent is table for node in layout.tables)
    ]
    return " || ".join([child_entries_sql(None, "doc", "NULL", "NULL"), *nested_arrays])


def _table_items_sql(
    table: TableSpec, map_sql: str, child_tables: dict[str, TableSpec]
) -> str:
    """Build SQL for a table's rows, each with its ``members`` map and, where it may be needed, its ``plain`` text."""
    fields_sql = _read(table, map_sql, _STRING_MAP_TYPE)
    if child_tables:
        remaining_sql = _remaining_fields_sql("whole", child_tables)
        fields_sql = f"transform({_read(table, map_sql, _VARIANT_MAP_TYPE)}, whole -> CAST({remaining_sql} AS {_STRING_MAP_TYPE}))"
    raw_text_sql = "array(string(NULL))"
    if table.repeats or table.plain_column:
        # Serializing objects to text is slow, so only do it when some item is not an object or is missing its key.
        checks_sql = _read(table, map_sql, "struct<>")
        if table.keyless_fault:
            checks_sql = (
                _read(table, map_sql, f"struct<{table.key_member}: string>")
                + f".{table.key_member}"
            )
        raw_text_sql = f"if(exists({checks_sql}, probe -> probe IS NULL), {_read(table, map_sql, 'string')}, array())"
    return f"CAST(arrays_zip({fields_sql}, {raw_text_sql}) AS array<struct<members: {_STRING_MAP_TYPE}, plain: string>>)"


def _remaining_fields_sql(map_sql: str, child_tables: dict[str, TableSpec]) -> str:
    """Build SQL that drops child table fields from a variant map, keeping values whose type the child cannot store."""
    when_clauses = []
    for field in sorted({path.split(".")[0] for path in child_tables}):
        if table := child_tables.get(field):
            expected_type = (
                "array<struct<>>"
                if table.repeats
                else "variant" if table.plain_column else "struct<>"
            )
            value_sql = f"nvl2(try_cast(value AS {expected_type}), NULL, value)"
        else:
            nested_tables = {
                path.split(".", 1)[1]: table
                for path, table in child_tables.items()
                if path.startswith(f"{field}.")
            }
            nested_remaining_sql = _remaining_fields_sql(
                f"try_cast(value AS {_VARIANT_MAP_TYPE})", nested_tables
            )
            to_variant_sql = "CASE WHEN rest IS NULL THEN value WHEN cardinality(rest) > 0 THEN to_variant_object(rest) END"
            value_sql = (
                f"transform(array({nested_remaining_sql}), rest -> {to_variant_sql})[0]"
            )
        when_clauses.append(f"WHEN '{field}' THEN {value_sql}")
    pruned_sql = f"transform_values({map_sql}, (name, value) -> CASE name {' '.join(when_clauses)} ELSE value END)"
    return f"map_filter({pruned_sql}, (name, value) -> value IS NOT NULL)"


def _read(table: TableSpec, map_sql: str, data_type: str) -> str:
    """Build SQL for an array of the values at a table's path in the map ``map_sql``, each cast to ``data_type``."""
    if not table.path:
        return f"array({map_sql})"
    field, dot, nested_path = table.path.removesuffix("[]").partition(".")
    sql_template = (
        f"try_variant_get({map_sql}['{field}'], '${dot}{nested_path}', '{{}}')"
    )
    return (
        sql_template.format(f"array<{data_type}>")
        if table.repeats
        else f"array({sql_template.format(data_type)})"
    )
