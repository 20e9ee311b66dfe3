"""Delete rows by key from every stored table that has the key column."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently
from bordereau.operators.joins import union_by_name
from bordereau.operators.merge import (
    create_keyed_table,
    delete_keys,
    create_direct_write_session,
)
from bordereau.sources.scratch import materialize, new_scratch_path
from bordereau.sources.store import StoredTable, get_output_table
from bordereau.sources.tables import read_table, read_tables

PURGED_TABLES = (
    "policy_versions",
    "policy_current",
    "vehicles",
    "vehicle_coverages",
    "billing_terms",
)


def purge_keys(tables: Mapping[str, StoredTable], keys_df: DataFrame) -> DataFrame:
    """Delete rows matching the single-column ``keys_df`` from each table with that column, and return audit counts.

    The purge is idempotent, so an interrupted run can be completed by rerunning it with the same keys.
    """
    (key_column,) = keys_df.columns

    def purge_table(name: str, table: StoredTable) -> DataFrame:
        rows_before = F.lit(table.read().count()).cast("bigint")
        has_key_column = key_column.lower() in (
            column.lower() for column in table.schema().names
        )
        if has_key_column:
            delete_keys(table, keys_df)
        remaining_key_count = (
            F.count_distinct(key_column)
            if has_key_column
            else F.lit(None).cast("bigint")
        )
        return table.read().agg(
            F.lit(name).alias("table_name"),
            F.lit(has_key_column).alias("has_key_column"),
            rows_before.alias("rows_before"),
            (rows_before - F.count("*")).alias("rows_removed"),
            F.count("*").alias("rows_after"),
            remaining_key_count.alias("refs_after"),
        )

    return materialize(
        union_by_name(
            *run_concurrently(
                keys_df.sparkSession,
                [partial(purge_table, *entry) for entry in tables.items()],
            )
        )
    )


def purge_policy_keys(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    status: str = "Submission Declined",
) -> DataFrame:
    """Delete declined quotes from working copies of the policy tables, and return audit counts per table.

    The keys are read from the unmodified source tables, so a rerun on the same ``target`` completes a partial purge.
    """
    target = target or new_scratch_path(spark, "purge")
    table_copies = {
        name: get_output_table(spark, target, name) for name in PURGED_TABLES
    }
    policies_df = union_by_name(
        *read_tables(spark, source, "policy_versions", "policy_current")
    )
    keys_table = get_output_table(spark, target, "purged_keys")

    write_tasks = [
        partial(
            keys_table.replace,
            policies_df.where(F.col("policy_status") == status).select("policy_ref"),
        )
    ]
    write_session = create_direct_write_session(spark)
    for name, copy in table_copies.items():
        if not copy.exists():
            write_tasks.append(
                partial(
                    _write_table_copy, copy, read_table(write_session, source, name)
                )
            )
    run_concurrently(spark, write_tasks)
    return purge_keys(table_copies, keys_table.read())


def _write_table_copy(copy: StoredTable, rows: DataFrame) -> None:
    if "policy_ref" in rows.columns:
        create_keyed_table(copy, rows, ["policy_ref"])
    else:
        copy.replace(rows)
