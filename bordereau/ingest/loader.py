"""Load deliveries into the tables of a layout.

Every stored row carries the ``landing_id`` of its delivery, and the row with the highest id is kept for each key. The
tables therefore depend only on which deliveries were loaded, not on load order, timing or repeated loads.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently, ensure_min_parallelism
from bordereau.functions.coercion import LEADING_DATE, coerce_sql
from bordereau.functions.text import quoted
from bordereau.ingest.layout import DOCUMENT_KEY, QUARANTINE, Layout, TableNode
from bordereau.ingest.members import (
    UNDECLARED_FIELDS_COLUMN,
    FieldSpec,
    add_field_columns,
    get_declared_fields,
    field_text_sql,
    undeclared_fields_sql,
    promote_declared_fields,
)
from bordereau.ingest.shredder import shred
from bordereau.operators.joins import union_by_name
from bordereau.operators.merge import keep_greatest, merge_distinct
from bordereau.operators.schema import normalize_nulls, conform_to_schema
from bordereau.sources.catalog import publish_view
from bordereau.sources.paths import input_bytes
from bordereau.sources.scratch import staged, staging_folder
from bordereau.sources.store import StoredTable, stored_tables

logger = logging.getLogger(__name__)

LOADED_TABLE = "loaded_deliveries"

_SHREDDED_SCHEMA = "policy_ref string, parent_key string, member_key string, ordinal int, members map<string,string>"
# Each shredding task writes one file per table. Small files are coalesced on read to limit a table's file count.
_MIN_READ_BYTES = 4 * 1024 * 1024


def load_documents(deliveries: DataFrame, layout: Layout, target: str) -> list[str]:
    """Upsert deliveries (``landing_id``, ``body``) into one table per layout entry under ``target``.

    A row with a higher ``landing_id`` replaces the stored row with the same key, including nulls; nothing is deleted.
    Any number of undeclared fields are kept in the ``other_members`` map. A newly declared field is promoted to a
    column and backfilled in existing rows. Invalid records go to the ``quarantine`` table with a reason. To complete an
    interrupted load, rerun it. Returns the names of the tables that received rows; other tables are not modified.
    """
    spark = deliveries.sparkSession
    id_type = deliveries.schema["landing_id"].dataType
    with staging_folder(spark, "shredded") as folder:
        for shredded_df in shred(deliveries, layout):
            shredded_df.write.parquet(
                f"{folder}/rows", mode="append", partitionBy="table_index"
            )

        def upsert_table(partition: str) -> str:
            node = layout.stored_tables[int(partition.removeprefix("table_index="))]
            table = StoredTable(spark, f"{target}/{node.table.name}")
            if metadata := table.describe():
                if metadata.schema["landing_id"].dataType != id_type:
                    raise ValueError(
                        f"{target} was loaded from another kind of source, whose order is not comparable"
                    )
                _backfill_table(table, metadata.schema.names, layout, node)
            reader = spark.read.schema(
                f"{_SHREDDED_SCHEMA}, landing_id {id_type.simpleString()}"
            )
            staged_df = reader.parquet(f"{folder}/rows/{partition}")
            batch = _apply_table_schema(
                staged_df.coalesce(1 + input_bytes(staged_df) // _MIN_READ_BYTES),
                layout,
                node,
            )
            if metadata and metadata.notes:
                missing_fields = {
                    name: field
                    for name, field in get_declared_fields(table).items()
                    if name not in batch.columns
                }
                batch = promote_declared_fields(batch, missing_fields)
            merge_distinct(table, batch, node.keys, keep_greatest("landing_id"))
            return node.table.name

        updated_tables = run_concurrently(
            spark,
            [
                partial(upsert_table, partition)
                for partition in folder.names("rows/table_index=*")
            ],
        )
    logger.info("loaded %d tables below %s", len(updated_tables), target)
    return updated_tables


def load_new_deliveries(
    deliveries: DataFrame,
    layout: Layout,
    target: str,
    cutoff_dates: Sequence[date] = (),
) -> None:
    """Load the deliveries whose ``landing_id`` is not yet recorded as loaded in ``target``, including late arrivals.

    ``cutoff_dates`` splits the deliveries into batches by landing date, each loaded and recorded before the next. This
    limits the work lost on failure and does not change the result.
    """
    loaded_table = StoredTable(deliveries.sparkSession, f"{target}/{LOADED_TABLE}")
    is_first_run = not loaded_table.exists()
    load_number_sql = " + ".join(
        ["0", *(f"if(landed_at >= DATE'{cutoff}', 1, 0)" for cutoff in cutoff_dates)]
    )
    deliveries = deliveries.withColumn("load_number", F.expr(load_number_sql))
    pending_df = deliveries.select("landing_id", "load_number")
    with staged(
        pending_df
        if is_first_run
        else pending_df.join(loaded_table.read(), "landing_id", "left_anti")
    ) as pending_df:
        for load_number, min_landing_id in sorted(
            pending_df.groupBy("load_number").agg(F.min("landing_id")).collect()
        ):
            in_batch = F.col("load_number") == load_number
            batch_ids = pending_df.where(in_batch).select("landing_id")
            # The lower bound is pushed down to the scan, which skips the document bodies loaded by earlier runs.
            batch = deliveries.where(in_batch & (F.col("landing_id") >= min_landing_id))
            load_documents(
                ensure_min_parallelism(
                    batch if is_first_run else batch.join(batch_ids, "landing_id")
                ),
                layout,
                target,
            )
            loaded_table.append(batch_ids)


def backfill_layout(
    spark: SparkSession, layout: Layout, target: str
) -> dict[str, list[str]]:
    """Add and backfill the columns declared in the layout since the tables under ``target`` were loaded.

    A load does this automatically for the tables it writes to. Returns the added columns for each changed table.
    """
    tables = stored_tables(spark, target)
    nodes = {
        node.table.name: node
        for node in layout.stored_tables
        if node.table.name in tables
    }
    tasks = [
        partial(
            _backfill_table,
            tables[name],
            tables[name].schema().names,
            layout,
            nodes[name],
        )
        for name in nodes
    ]
    return {
        name: added_columns
        for name, added_columns in zip(nodes, run_concurrently(spark, tasks))
        if added_columns
    }


def read_loaded(
    spark: SparkSession, layout: Layout, target: str, name: str
) -> DataFrame:
    """Read one table of a layout, or return an empty DataFrame with its declared schema if it does not exist yet."""
    table = StoredTable(spark, f"{target}/{name}")
    if table.exists():
        return table.read()
    node = {node.table.name: node for node in layout.stored_tables}[name]
    return _apply_table_schema(
        conform_to_schema(spark.range(0), f"{_SHREDDED_SCHEMA}, landing_id bigint"),
        layout,
        node,
    )


def register_loaded_views(
    spark: SparkSession, layout: Layout, target: str, prefix: str, *names: str
) -> dict[str, str]:
    """Register tables of a layout as session views named ``<prefix>_<name>`` and return the view names by table."""
    views = {name: f"{prefix}_{name}" for name in names}
    for name, view in views.items():
        publish_view(read_loaded(spark, layout, target, name), view)
    return views


def add_child_counts(parents: DataFrame, **children: DataFrame) -> DataFrame:
    """Add one column per keyword argument with that child table's row count for the parent's ``policy_ref``."""
    tagged_dfs = (
        df.selectExpr(f"{DOCUMENT_KEY} AS policy_ref", f"1 AS {name}")
        for name, df in children.items()
    )
    counts = (
        union_by_name(*tagged_dfs)
        .groupBy("policy_ref")
        .agg(*(F.count(name).alias(name) for name in children))
    )
    return parents.join(counts, "policy_ref", "left").fillna(0, list(children))


def _apply_table_schema(
    shredded_df: DataFrame, layout: Layout, placed: TableNode
) -> DataFrame:
    """Project shredded rows onto their table's schema, which is derived from the layout alone."""
    fields = _map_columns_to_fields(placed)
    key_field = placed.table.key_member
    undeclared_sql = undeclared_fields_sql(
        "members",
        [field.steps for field in fields.values()] + [(key_field,)] * bool(key_field),
    )
    has_value = (
        "value NOT IN ('NaN', 'nan', '[]')"
        if _should_clean_values(layout, placed)
        else "value IS NOT NULL"
    )
    df = shredded_df.selectExpr(
        *(
            f"{expr} AS {quoted(name)}"
            for name, expr in _key_column_exprs(placed).items()
        ),
        *(
            f"{field_text_sql('members', field.steps)} AS {quoted(name)}"
            for name, field in fields.items()
        ),
        f"map_filter(coalesce({undeclared_sql}, map()), (name, value) -> {has_value}) AS {UNDECLARED_FIELDS_COLUMN}",
        "landing_id",
    )
    target_types = {
        name: field.data_type
        for name, field in fields.items()
        if field.data_type != "string"
    }
    cast_exprs = {
        name: f"{coerce_sql(quoted(name), data_type)} AS {quoted(name)}"
        for name, data_type in target_types.items()
    }
    if cast_exprs:
        column_names = (
            *_key_column_exprs(placed),
            *fields,
            UNDECLARED_FIELDS_COLUMN,
            "landing_id",
        )
        df = df.selectExpr(
            *(cast_exprs.get(name, quoted(name)) for name in column_names)
        )
    return _apply_cleaning_and_defaults(df, layout, placed, list(fields))


def _backfill_table(
    table: StoredTable, columns: list[str], layout: Layout, placed: TableNode
) -> list[str]:
    new_fields = {
        name: field
        for name, field in _map_columns_to_fields(placed).items()
        if name not in columns
    }
    return (
        add_field_columns(
            table,
            new_fields,
            lambda df: _apply_cleaning_and_defaults(
                df, layout, placed, list(new_fields)
            ),
        )
        if new_fields
        else []
    )


def _apply_cleaning_and_defaults(
    rows: DataFrame, layout: Layout, placed: TableNode, columns: list[str]
) -> DataFrame:
    """Apply the layout's null normalization and default values to the given typed columns."""
    rows = (
        normalize_nulls(rows, columns) if _should_clean_values(layout, placed) else rows
    )
    defaults = {
        name: value for name, value in placed.table.defaults.items() if name in columns
    }
    return rows.fillna(defaults) if defaults else rows


def _should_clean_values(layout: Layout, placed: TableNode) -> bool:
    return layout.clean_values and placed.table is not QUARANTINE


def _key_column_exprs(placed: TableNode) -> dict[str, str]:
    """Return SQL expressions for the columns that identify a shredded row's document and its location within it."""
    table = placed.table
    has_string_parent_key = placed.parent and placed.parent.key_member
    key_exprs = {
        DOCUMENT_KEY: "policy_ref",
        placed.inherited_key: (
            "parent_key" if has_string_parent_key else "int(parent_key)"
        ),
        table.ordinal: "ordinal",
        table.key_member: f"CAST(member_key AS {table.columns.get(table.key_member, 'string')})",
    }
    return {name: expr for name, expr in key_exprs.items() if name}


def _map_columns_to_fields(placed: TableNode) -> dict[str, FieldSpec]:
    """Map column names to fields, joining each path with underscores. Case-insensitive name collisions get a suffix."""
    table, columns = placed.table, {}
    used_names = {
        name.lower()
        for name in (*_key_column_exprs(placed), UNDECLARED_FIELDS_COLUMN, "landing_id")
    }
    for path, data_type in table.columns.items():
        if path == table.key_member:
            continue
        name = path.replace(".", "_")
        while name.lower() in used_names:
            name += "_member"
        used_names.add(name.lower())
        columns[name] = FieldSpec(path, data_type)
    return columns | {
        name: FieldSpec(path, LEADING_DATE) for name, path in table.days.items()
    }
