"""Crash-safe Parquet tables: write to a staging directory, then publish by renaming.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Here Spark writes next to the table, and
only a committed write is renamed into place, either as the whole directory or as individual partitions. Replaced data
is archived, not deleted. The table itself is a plain Parquet directory and supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bordereau.functions.text import quoted
from bordereau.sources.controls import ControlTotals
from bordereau.sources.description import BucketSpec, TableMetadata, Partitioning
from bordereau.sources.metastore import register_table
from bordereau.sources.paths import SharedPath
from bordereau.sources.scratch import new_scratch_path

Transform = Callable[[DataFrame], DataFrame]

# Parquet's standard summary file for a directory's schema, which readers prefer over the schema of any data file.
SCHEMA_FILE = "_common_metadata"
# File in a directory of stored tables that names the catalog database they are registered in.
DATABASE_FILE = "_database"


class StoredTable:
    """A Parquet table at ``path``. Staged and replaced files are kept in a sibling ``_work`` directory.

    A write with ``controls`` is published only if its control totals match. ``notes`` are custom metadata published
    together with the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.work = self.folder.parent / f"_work/{self.folder.name}"
        self._next_table, self._next_parts = (
            self.work / "next_table",
            self.work / "next_partitions",
        )
        self._schema_file = self.folder / SCHEMA_FILE

    def exists(self) -> bool:
        return bool(self._layers())

    def describe(self) -> TableMetadata | None:
        """Return the table's schema, layout, control totals and notes, or None if the table does not exist."""
        return self._describe(self._layers())

    def schema(self) -> StructType:
        return self._described(self._layers()).schema

    def size(self) -> int:
        return sum(layer.size() for layer in self._layers())

    def partitions(self) -> set[str]:
        return {name for layer in self._layers() for name in layer.names("*=*")}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partition directories. Call again after the table changes."""
        layers = self._layers()
        metadata = self._described(layers)
        if partitions is None and len(layers) == 1:
            return _read(metadata, layers[0])
        remaining_partitions, layer_dfs = (
            self.partitions() if partitions is None else set(partitions)
        ), []
        for layer in layers:
            layer_partitions = {
                name for name in remaining_partitions if (layer / name).exists()
            }
            layer_dfs.append(_read(metadata, layer, sorted(layer_partitions)))
            remaining_partitions -= layer_partitions
        return reduce(DataFrame.union, layer_dfs)

    def create_if_missing(
        self, schema: StructType, by: Partitioning | None = None
    ) -> None:
        """Create an empty, readable table unless one already exists."""
        if not self.exists():
            self._publish(
                self._next_table, None, TableMetadata(schema.toNullable(), by)
            )

    def replace(
        self,
        rows: DataFrame,
        by: Partitioning | None = None,
        bucket_spec: BucketSpec | None = None,
        *,
        controls: ControlTotals | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the table's data, schema and layout."""
        layout = TableMetadata(
            rows.schema.toNullable(),
            by,
            bucket_spec,
            notes=_merge_notes(self.describe(), notes),
        )
        self._publish(self._next_table, rows, layout, controls)

    def replace_partitions(
        self,
        rows: DataFrame,
        by: Partitioning,
        emptied: Iterable = (),
        *,
        controls: ControlTotals | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others whose values are in ``emptied``.

        All other partitions are untouched. ``rows`` may add new columns, which read as null in those partitions.
        """
        metadata = self.describe()
        if metadata and metadata.by != by and not self._holds_only(by):
            raise ValueError(f"{self.folder} is not partitioned by {by.name}")
        if metadata:
            existing_cols = {name.lower() for name in metadata.schema.names}
            if not existing_cols <= {name.lower() for name in rows.columns}:
                raise ValueError(
                    f"{self.folder} has the columns {sorted(existing_cols)}, not {rows.columns}"
                )
            rows = rows.to(
                StructType(
                    [
                        *metadata.schema,
                        *(
                            field
                            for field in rows.schema
                            if field.name.lower() not in existing_cols
                        ),
                    ]
                )
            )
        layout = TableMetadata(
            rows.schema.toNullable(),
            by,
            metadata and metadata.clusters,
            notes=_merge_notes(metadata, notes),
        )
        self._publish(
            self._next_parts if metadata else self._next_table,
            rows,
            layout,
            controls,
            emptied,
        )

    def append(self, rows: DataFrame, by: Partitioning | None = None) -> None:
        """Append rows to their partitions, matching columns by name. ``by`` applies only when creating the table.

        Spark moves the new files into place when its job commits.
        """
        self._finish()
        self.create_if_missing(rows.schema, by)
        metadata = self.describe()
        if set(metadata.schema.names) != set(rows.columns) or metadata.clusters:
            raise ValueError(
                f"{self.folder} is clustered, or has other columns than {rows.columns}"
            )
        _write(rows.to(metadata.schema), self.folder, metadata)
        self._update_catalog()

    def register(self, database: str) -> None:
        """Register the table's current definition in the catalog, under its directory name."""
        register_table(
            database, self.folder.name, self.folder, self.read([]), self.describe()
        )

    def _update_catalog(self) -> None:
        database_file = self.folder.parent / DATABASE_FILE
        if database_file.exists():
            self.register(database_file.read_text())

    def _layers(self) -> list[SharedPath]:
        """Return the data directories, newest first, including any committed write not yet moved into place."""
        if self._next_table.exists():
            return [self._next_table]
        if self._next_parts.exists():
            return [self._next_parts, self.folder]
        return [self.folder] if self._schema_file.exists() else []

    def _describe(self, layers: list[SharedPath]) -> TableMetadata | None:
        pending_schema_files = (
            file
            for layer in layers
            if layer is not self.folder and (file := layer / SCHEMA_FILE).exists()
        )
        return (
            TableMetadata.of_footer(
                next(pending_schema_files, self._schema_file).read_bytes()
            )
            if layers
            else None
        )

    def _described(self, layers: list[SharedPath]) -> TableMetadata:
        if not layers:
            raise FileNotFoundError(f"no table is stored at {self.folder}")
        return self._describe(layers)

    def _holds_only(self, by: Partitioning) -> bool:
        """Return whether all data is inside the partition directories of ``by``."""
        return all(
            layer.count("[a-zA-Z]*") == layer.count(f"{by.name}=*")
            for layer in self._layers()
        )

    def _publish(
        self,
        commit_dir: SharedPath,
        rows: DataFrame | None,
        layout: TableMetadata,
        controls: ControlTotals | None = None,
        emptied: Iterable = (),
    ) -> None:
        if not self.exists() and self.folder.count("*"):
            raise FileExistsError(f"{self.folder} holds files, but no stored table")
        with self.work.temporary_folder("draft") as staging_dir:
            write = partial(_write, folder=staging_dir, layout=layout)
            if controls:
                layout = layout.with_totals(
                    controls.check(rows, write, partial(_read, layout, staging_dir))
                )
            elif rows is not None:
                write(rows)
            for partition_value in emptied:
                (staging_dir / layout.by.folder(partition_value)).make_folder()
            (staging_dir / SCHEMA_FILE).write_bytes(layout.to_footer())
            self._finish()
            staging_dir.rename(commit_dir)
        self._finish()
        self._update_catalog()

    def _finish(self) -> None:
        """Move a committed write into place. Safe to rerun after an interruption at any point."""
        archive_subdir = f"replaced/{uuid.uuid4().hex}"
        if self._next_table.exists():
            _swap_folder(self._next_table, self.folder, self.work / archive_subdir)
        elif self._next_parts.exists():
            for name in self._next_parts.names(f"{{{SCHEMA_FILE},*=*}}"):
                _swap_folder(
                    self._next_parts / name,
                    self.folder / name,
                    self.work / f"{archive_subdir}/{name}",
                )
            self._next_parts.rename(self.work / f"{archive_subdir}/_published")


def get_output_table(spark: SparkSession, target: str | None, name: str) -> StoredTable:
    """Return the table ``name`` in a job's ``target`` directory, or in a new scratch directory if there is none."""
    return StoredTable(spark, f"{target or new_scratch_path(spark, name)}/{name}")


def stored_tables(spark: SparkSession, target: str) -> dict[str, StoredTable]:
    """Return all tables stored in the ``target`` directory, keyed by name."""
    folder = SharedPath(spark, target)
    # A crash between two renames can leave a table with only its work directory.
    names = sorted({*folder.names("[a-zA-Z]*"), *folder.names("_work/*")})
    return {
        name: table
        for name in names
        if (table := get_output_table(spark, target, name)).exists()
    }


def _merge_notes(
    metadata: TableMetadata | None, new_notes: Mapping[str, object] | None
) -> dict[str, object]:
    return {**(metadata.notes if metadata else {}), **(new_notes or {})}


def _read(
    layout: TableMetadata, folder: SharedPath, partitions: list[str] | None = None
) -> DataFrame:
    paths = (
        [str(folder)]
        if partitions is None
        else [f"{folder}/{name}" for name in partitions]
    )
    reader = folder.spark.read.schema(layout.schema)
    if paths and layout.by and layout.by.is_column:
        return (
            reader.option("basePath", str(folder))
            .parquet(*paths)
            .selectExpr(*map(quoted, layout.schema.names))
        )
    return reader.parquet(*paths, recursiveFileLookup=True)


def _write(rows: DataFrame, folder: SharedPath, layout: TableMetadata) -> None:
    """Append ``rows`` as Parquet files to an existing directory."""
    by, bucket_spec = layout.by, layout.clusters
    writer = (
        rows.withColumn(by.name, F.expr(by.value)).write.partitionBy(by.name)
        if by
        else rows.write
    )
    # Skip the _SUCCESS marker, since the schema file marks a table as complete.
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if not bucket_spec:
        writer.parquet(str(folder), mode="append")
        return
    # Spark supports bucketing only for named tables. This one is external, so dropping it leaves the files in place.
    temp_table_name = f"draft_{uuid.uuid4().hex}"
    writer = writer.bucketBy(bucket_spec.count, bucket_spec.column).sortBy(
        *bucket_spec.order
    )
    writer.saveAsTable(
        temp_table_name, format="parquet", mode="append", path=folder.qualified()
    )
    rows.sparkSession.sql(f"DROP TABLE {temp_table_name}")


def _swap_folder(
    source_path: SharedPath, target_path: SharedPath, archive_path: SharedPath
) -> None:
    if target_path.exists():
        target_path.rename(archive_path)
    source_path.rename(target_path)
