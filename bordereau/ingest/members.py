"""Declared and undeclared fields of stored documents.

Each stored row keeps fields that have no column in the ``other_members`` map. Declaring such a field later promotes
it to a typed column for both existing and new rows, so no documents need to be reloaded.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.functions.text import sql_string
from bordereau.operators.nested import Path
from bordereau.operators.schema import align_types
from bordereau.sources.store import StoredTable, Transform

UNDECLARED_FIELDS_COLUMN = "other_members"


class FieldSpec(NamedTuple):
    """A field's case-sensitive dotted ``path`` and data type. Values that cannot be cast to the type become null."""

    path: str
    data_type: str

    @property
    def steps(self) -> Path:
        return tuple(self.path.split("."))


def add_field_columns(
    table: StoredTable,
    fields: Mapping[str, FieldSpec],
    post_transform: Transform | None = None,
) -> list[str]:
    """Add a column for each field that does not have one, and backfill it using only the stored rows.

    The table is rewritten once, without a shuffle and preserving its partitioning and clustering. It is left unchanged
    on failure, and declaring the same fields again is a no-op. ``post_transform`` is applied to the backfilled rows
    just before the write. Returns the names of the new columns.
    """
    metadata = table.describe()
    declared_fields = get_declared_fields(table)
    if conflicts := [
        name
        for name, field in fields.items()
        if declared_fields.get(name, field) != field
    ]:
        raise ValueError(f"{table.folder} has declared {conflicts} otherwise")
    existing_columns = {name.lower() for name in metadata.schema.names}
    new_fields = {
        name: field
        for name, field in fields.items()
        if name.lower() not in existing_columns
    }
    if new_fields:
        backfilled_df = promote_declared_fields(table.read(), new_fields)
        table.replace(
            post_transform(backfilled_df) if post_transform else backfilled_df,
            metadata.by,
            metadata.clusters,
            notes={"members": declared_fields | new_fields},
        )
    return list(new_fields)


def get_declared_fields(table: StoredTable) -> dict[str, FieldSpec]:
    """Return the fields added by ``add_field_columns``, keyed by column name. Later batches are cast to these types."""
    if not (metadata := table.describe()):
        raise FileNotFoundError(f"no table is stored at {table.folder}")
    return {
        name: FieldSpec(*field)
        for name, field in metadata.notes.get("members", {}).items()
    }


def promote_declared_fields(
    df: DataFrame, fields: Mapping[str, FieldSpec]
) -> DataFrame:
    """Move fields out of ``other_members`` into typed columns named by the keys of ``fields``."""
    text_columns = {
        name: F.expr(field_text_sql(UNDECLARED_FIELDS_COLUMN, field.steps))
        for name, field in fields.items()
    }
    undeclared_sql = undeclared_fields_sql(
        UNDECLARED_FIELDS_COLUMN, [field.steps for field in fields.values()]
    )
    remaining_fields = F.expr(
        f"map_filter(coalesce({undeclared_sql}, map()), (name, value) -> value IS NOT NULL)"
    )
    column_types = {name: field.data_type for name, field in fields.items()}
    return align_types(
        df.withColumns(text_columns | {UNDECLARED_FIELDS_COLUMN: remaining_fields}),
        column_types,
    )


def field_text_sql(map_sql: str, path: Path) -> str:
    """Build SQL that extracts the string at ``path`` from a field map whose nested values are JSON."""
    value_sql = f"{map_sql}[{sql_string(path[0])}]"
    for segment in path[1:]:
        value_sql = f"try_cast(try_parse_json({value_sql}) AS map<string,string>)[{sql_string(segment)}]"
    return value_sql


def undeclared_fields_sql(map_sql: str, declared_paths: Collection[Path]) -> str:
    """Build SQL for the fields that have no column. A partly declared object keeps only its undeclared fields."""
    top_level_names = ", ".join(
        sql_string(path[0]) for path in declared_paths if len(path) == 1
    )
    filtered_sql = (
        f"map_filter({map_sql}, (name, value) -> name NOT IN ({top_level_names}))"
        if top_level_names
        else map_sql
    )
    when_clauses = []
    for parent_field in sorted({path[0] for path in declared_paths if len(path) == 2}):
        nested_names = ", ".join(
            sql_string(path[1])
            for path in declared_paths
            if len(path) == 2 and path[0] == parent_field
        )
        remaining_sql = f"map_filter(try_cast(try_parse_json(value) AS map<string,variant>), (n, v) -> n NOT IN ({nested_names}))"
        when_clauses.append(
            f"WHEN {sql_string(parent_field)} THEN nullif(coalesce(to_json({remaining_sql}), value), '{{}}')"
        )
    case_sql = f"CASE name {' '.join(when_clauses)} ELSE value END"
    return (
        f"transform_values({filtered_sql}, (name, value) -> {case_sql})"
        if when_clauses
        else filtered_sql
    )
