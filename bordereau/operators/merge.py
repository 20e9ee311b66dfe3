"""Merge batches into stored tables by key, with null-safe key matching and schema evolution for new columns.

A keyed table is partitioned by a hash of its first key column, or by a date in the key, and records this in its
metadata. All rows for one ``policy_ref`` therefore share a partition in each table, regardless of the other key
columns. Merges and deletes follow the table's partitioning, and read and overwrite only the affected partitions.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently
from bordereau.functions.text import quoted
from bordereau.operators.joins import join_null_safe, union_by_name
from bordereau.operators.key_filter import KeyFilter
from bordereau.operators.ordering import get_latest_records
from bordereau.operators.schema import (
    align_types,
    conform_to_schema,
    cast_void_columns_to_string,
)
from bordereau.session import clone_session
from bordereau.sources.controls import ObservedTotals
from bordereau.sources.description import (
    TableMetadata,
    Partitioning,
    partition_by_key_hash,
)
from bordereau.sources.paths import input_bytes
from bordereau.sources.scratch import staged
from bordereau.sources.store import StoredTable, Transform
from bordereau.sources.tables import MAX_BROADCAST_BYTES

MergeRule = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

BUCKET_BYTES_SETTING = "spark.bordereau.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 * 1024 * 1024
# Caps the number of partitions a write can reference. Past this limit, buckets grow in size rather than in number.
MAX_BUCKETS = 4**8

# Below this size, a merge is faster in a single task than with a shuffle.
_SINGLE_TASK_MAX_BYTES = 4 * 1024 * 1024

# A task writing to fewer partitions than this keeps one file open for each. Otherwise it sorts its rows, which may spill.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32

# At this many deleted keys per partition, a key scan would prune partitions only if almost no key has rows in the table.
_KEYS_PER_PARTITION = 64


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, making it ambiguous which row to store."""


def replace_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch, replacing each matching stored row entirely."""
    return union_by_name(join_null_safe(stored, batch, keys, "left_anti"), batch)


def update_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch, overwriting stored values even with nulls. Columns missing from the batch are preserved."""
    batch_columns = {name.lower() for name in batch.columns}
    missing_columns = [
        name for name in stored.columns if name.lower() not in batch_columns
    ]
    return replace_rows(
        stored, _coalesce_with_stored(stored, batch, keys, missing_columns), keys
    )


def patch_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch, overwriting stored values only with non-null values."""
    value_columns = [name for name in stored.columns if name not in keys]
    return replace_rows(
        stored, _coalesce_with_stored(stored, batch, keys, value_columns), keys
    )


def keep_greatest(column: str) -> MergeRule:
    """Return a merge rule that keeps the row with the greater ``column`` value. The batch row wins ties."""

    def rule(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        combined_df = union_by_name(stored, batch.selectExpr("*", "true AS _is_new"))
        return get_latest_records(combined_df, keys, [column, "_is_new"]).selectExpr(
            *map(quoted, combined_df.columns[:-1])
        )

    return rule


def _coalesce_with_stored(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], columns: list[str]
) -> DataFrame:
    if not columns:
        return batch
    stored_values_df = stored.select(
        *map(quoted, keys), F.struct(*map(quoted, columns)).alias("_stored")
    )
    return (
        join_null_safe(
            union_by_name(stored.limit(0), batch), stored_values_df, keys, "left"
        )
        .withColumns(
            {
                name: F.coalesce(quoted(name), f"_stored.{quoted(name)}")
                for name in columns
            }
        )
        .drop("_stored")
    )


def upsert(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = update_rows,
) -> None:
    """Merge a batch into a table, creating the table if needed. An empty batch leaves an existing table unchanged."""
    if table.exists():
        batch = align_types(batch, dict(table.read().dtypes))
    with staged(cast_void_columns_to_string(batch)) as staged_df:
        key = F.struct(*map(quoted, keys)).alias("key")
        most_frequent = staged_df.groupBy(key).count().orderBy(F.desc("count")).first()
        if most_frequent and most_frequent["count"] > 1:
            raise DuplicateKeyError(
                f"{most_frequent['count']} rows have the key {most_frequent.key.asDict()}"
            )
        if most_frequent or not table.exists():
            merge_distinct(table, staged_df, keys, rule)


def merge_distinct(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    rule: MergeRule,
    by: Partitioning | None = None,
) -> None:
    """Merge a file-backed batch with unique keys into a table. The stored column types take precedence.

    ``by`` applies only if the table is not partitioned yet, and must depend only on the keys. It defaults to hash buckets.
    """
    if not (metadata := table.describe()):
        create_keyed_table(table, batch, keys, by)
        return
    batch = align_types(
        batch, {field.name: field.dataType.simpleString() for field in metadata.schema}
    )
    total_bytes = table.size() + input_bytes(batch)
    partitioning = _choose_partitioning(table, metadata.by or by, keys, total_bytes)
    affected_partitions = (
        _find_affected_partitions(batch, keys, metadata)
        if partitioning == metadata.by
        else None
    )

    def apply_merge(rows: DataFrame) -> DataFrame:
        return (
            rule(rows.coalesce(1), batch.coalesce(1), keys)
            if total_bytes < _SINGLE_TASK_MAX_BYTES
            else rule(rows, batch, keys)
        )

    _rewrite(table, metadata, partitioning, affected_partitions, apply_merge)


def replace_groups(table: StoredTable, groups: DataFrame, rows: DataFrame) -> None:
    """Replace all stored rows that match ``groups`` on its columns with ``rows``, in a single write.

    ``rows`` must belong to those groups; a group with no new rows is deleted. Both DataFrames must be file-backed.
    """
    keys = groups.columns
    if not (metadata := table.describe()):
        create_keyed_table(table, rows, keys)
        return
    partitioning = _choose_partitioning(
        table, metadata.by, keys, table.size() + input_bytes(rows)
    )
    affected_partitions = (
        _find_affected_partitions(groups, keys, metadata)
        if partitioning == metadata.by
        else None
    )
    _rewrite(
        table,
        metadata,
        partitioning,
        affected_partitions,
        lambda df: union_by_name(join_null_safe(df, groups, keys, "left_anti"), rows),
    )


def create_direct_write_session(spark: SparkSession) -> SparkSession:
    """Clone a session with concurrent file writers enabled, so its DataFrames write to a few partitions without a sort."""
    return clone_session(spark, {_OPEN_FILES_SETTING: str(_MAX_OPEN_FILES)})


def create_keyed_table(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    by: Partitioning | None = None,
) -> None:
    """Write ``rows`` as a table that supports partition-level merges and deletes by ``keys``, or by the first key.

    This needs one shuffle, or none if there are few buckets and ``rows`` was read through a session from
    ``create_direct_write_session``.
    """
    partitioning = _choose_partitioning(table, by, keys, input_bytes(rows))
    is_direct_write = (
        partitioning
        and partitioning.buckets
        and partitioning.buckets < int(rows.sparkSession.conf.get(_OPEN_FILES_SETTING))
    )
    table.replace(
        rows if is_direct_write else _repartition_for_write(rows, partitioning),
        partitioning,
    )


def delete_keys(table: StoredTable, keys: DataFrame) -> int:
    """Delete the rows that match ``keys`` on all of its columns, and return the number deleted."""
    return delete_keys_from_tables([table], keys)[0]


def delete_keys_from_tables(
    tables: Sequence[StoredTable], keys: DataFrame
) -> list[int]:
    """Apply ``delete_keys`` to tables whose key columns have the same types, preserving each table's partitioning.

    A single job scans only the key columns of the partitions the keys map to, or of all partitions if a table is
    partitioned by another column. Only partitions with matches are rewritten, and the remaining rows need no shuffle.

    Pass the parent table first. If it contains enough of the keys that every partition of a table is expected to be
    affected, that table skips the scan and is fully rewritten, with row counts observed during the write.
    """
    if not tables:
        return []
    key_columns = keys.columns
    table_metadata = [table.describe() for table in tables]
    with staged(
        keys.to(tables[0].read([]).select(*map(quoted, key_columns)).schema).distinct()
    ) as keys:
        key_filter = (
            KeyFilter(keys) if input_bytes(keys) > MAX_BROADCAST_BYTES else None
        )

        def filter_matching(rows: DataFrame) -> DataFrame:
            if key_filter:
                return key_filter.matching(rows)
            return join_null_safe(rows, F.broadcast(keys), key_columns, "left_semi")

        def exclude_matching(
            rows: DataFrame,
            by: Partitioning | None,
            observed_df: DataFrame | None = None,
        ) -> DataFrame:
            """Drop matching rows. ``observed_df`` replaces ``rows`` only in the shuffle-free branch, to avoid double counting."""
            if key_filter:
                false_positives_df = join_null_safe(
                    key_filter.candidates(rows), keys, key_columns, "left_anti"
                )
                return key_filter.ruled_out(observed_df or rows).union(
                    _repartition_for_write(false_positives_df, by)
                )
            return join_null_safe(
                observed_df or rows, F.broadcast(keys), key_columns, "left_anti"
            )

        def scan_key_columns(index: int) -> DataFrame:
            metadata = table_metadata[index]
            partition_values = _find_affected_partitions(keys, key_columns, metadata)
            df = tables[index].read(
                None
                if partition_values is None
                else map(metadata.by.folder, partition_values)
            )
            partition_expr = (
                f"string({metadata.by.value if metadata.by else 'NULL'}) AS _folder"
            )
            return df.selectExpr(
                *map(quoted, key_columns), f"{index} AS _table", partition_expr
            )

        parent_key_count = (
            filter_matching(scan_key_columns(0))
            .select(*map(quoted, key_columns))
            .distinct()
            .count()
            if tables[1:]
            else 0
        )
        scan_indices = [
            index
            for index, metadata in enumerate(table_metadata)
            if not _keys_span_all_partitions(parent_key_count, metadata)
        ]
        match_counts: dict[int, dict[str | None, int]] = {
            index: {} for index in scan_indices
        }
        if scan_indices:
            scans = run_concurrently(
                keys.sparkSession,
                [partial(scan_key_columns, index) for index in scan_indices],
            )
            for index, partition_value, count in (
                filter_matching(union_by_name(*scans))
                .groupBy("_table", "_folder")
                .count()
                .collect()
            ):
                match_counts[index][partition_value] = count

        def delete_from_table(
            table: StoredTable,
            stored: TableMetadata,
            partition_counts: dict[str | None, int] | None,
        ) -> int:
            if partition_counts == {}:
                return 0
            source = (
                StoredTable(create_direct_write_session(table.spark), str(table.folder))
                if stored.by
                else table
            )
            if partition_counts:
                _rewrite(
                    table,
                    stored,
                    stored.by,
                    list(partition_counts),
                    partial(exclude_matching, by=stored.by),
                    source,
                )
                return sum(partition_counts.values())
            df = source.read()
            before = ObservedTotals(df, {"rows": "count(*)"})
            after = ObservedTotals(
                exclude_matching(df, stored.by, before.rows), {"rows": "count(*)"}
            )
            table.replace(after.rows, stored.by, stored.clusters)
            return before.observed().get("rows", 0) - after.observed().get("rows", 0)

        delete_tasks = [
            partial(delete_from_table, *entry, match_counts.get(index))
            for index, entry in enumerate(zip(tables, table_metadata))
        ]
        return run_concurrently(keys.sparkSession, delete_tasks)


def _keys_span_all_partitions(key_count: int, stored: TableMetadata) -> bool:
    """Return whether ``key_count`` keys are expected to hit every partition of a hash-bucketed or unpartitioned table."""
    num_partitions = stored.by.buckets if stored.by else 1
    return (
        bool(num_partitions)
        and not stored.clusters
        and key_count >= _KEYS_PER_PARTITION * num_partitions
    )


def _choose_partitioning(
    table: StoredTable, by: Partitioning | None, keys: Sequence[str], size: int
) -> Partitioning | None:
    """Return ``by`` unless a table of ``size`` bytes needs more buckets. A table that fits one bucket is unpartitioned.

    Buckets start below ``spark.bordereau.bucketBytes`` and may grow to four times that, so a table is repartitioned
    only after it has quadrupled in size.
    """
    bucket_bytes = int(
        table.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    )
    num_buckets = 1
    if by and (not by.buckets or size <= 4 * by.buckets * bucket_bytes):
        return by
    while num_buckets * bucket_bytes < size and num_buckets < MAX_BUCKETS:
        num_buckets *= 4
    return (
        partition_by_key_hash(by.columns if by else keys, num_buckets)
        if num_buckets > 1
        else None
    )


def _find_affected_partitions(
    rows: DataFrame, keys: Sequence[str], stored: TableMetadata
) -> list | None:
    """Return the values of the partitions that may contain the ``keys`` of ``rows``, or None if pruning is not possible."""
    by = stored.by
    key_names = {key.lower() for key in keys}
    if by and not by.columns:
        raise ValueError(
            f"the rows of a table that is partitioned by {by.name} cannot be changed"
        )
    if not by or by.columns[0].lower() not in key_names:
        return None
    can_prune_expr = (
        "true"
        if key_names >= {name.lower() for name in by.columns}
        else f"{quoted(by.columns[0])} IS NOT NULL"
    )
    typed_df = conform_to_schema(rows.select(*map(quoted, keys)), stored.schema)
    partitions = typed_df.selectExpr(by.value, can_prune_expr).distinct().collect()
    return (
        [value for value, _ in partitions]
        if all(can_prune for _, can_prune in partitions)
        else None
    )


def _rewrite(
    table: StoredTable,
    stored: TableMetadata,
    by: Partitioning | None,
    values: list | None,
    change: Transform,
    direct: StoredTable | None = None,
) -> None:
    """Apply ``change`` to the partitions in ``values``, or else to the whole table, which commits in a single rename.

    If ``change`` keeps the rows of each file together, pass the same table as ``direct``. The data is then read
    through that table's session and is not repartitioned before the write.
    """
    source, shuffle_by = (direct, None) if direct else (table, by)
    if not by or values is None or len(values) == by.buckets:
        table.replace(
            _repartition_for_write(change(source.read()), shuffle_by),
            by,
            stored.clusters,
        )
    elif values:
        updated_df = change(source.read(map(by.folder, values)))
        table.replace_partitions(
            (
                _repartition_for_write(updated_df, shuffle_by)
                if len(values) > 1
                else updated_df
            ),
            by,
            values,
        )


def _repartition_for_write(rows: DataFrame, by: Partitioning | None) -> DataFrame:
    """Rebalance by partition value so that tasks do not each write a small file to every partition."""
    return (
        rows.withColumn("_folder", F.expr(by.value))
        .hint("rebalance", "_folder")
        .drop("_folder")
        if by
        else rows
    )
