"""Scheduled incremental load of a landing folder.

Files are tracked by name rather than by timestamp, so late-arriving files are picked up regardless of age. A run first
records its input files and their counts, then upserts, and writes the log last. The upsert is idempotent, so a run
interrupted at any point is resumed by the next call and keeps its original run number and counts.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently, ensure_min_parallelism
from bordereau.functions.dates import truncate_to_month
from bordereau.ingest.deliveries import documents
from bordereau.ingest.layout import DOCUMENT_KEY, Layout
from bordereau.ingest.loader import load_documents, read_loaded
from bordereau.ingest.policy_layout import POLICY_LAYOUT
from bordereau.ingest.policy_load import DEFAULT_CONTAINER, container_path
from bordereau.operators.joins import union_by_name
from bordereau.operators.schema import to_struct_type, conform_to_schema
from bordereau.sources.description import by_column
from bordereau.sources.landing import (
    extract_partition_value,
    list_landing_files,
    open_landing_files,
)
from bordereau.sources.scratch import new_scratch_path, staged, staging_folder
from bordereau.sources.store import StoredTable, get_output_table

logger = logging.getLogger(__name__)

FILES_PER_READ = 10_000

FILE_SCHEMA = "run int, file string, is_readable boolean, deliveries bigint"
LOG_SCHEMA = """
    run int, container string, landing_month date, documents bigint, ids bigint, new_ids bigint, stored_policies bigint
"""
_RAW_DELIVERY_SCHEMA = "file string, modified timestamp, landing_id string, body string"
_RUN_PARTITIONING = by_column("run")


class LandingLoader:
    """Incrementally loads the JSON array files under ``landing`` into a layout's tables under ``target``.

    A file's container and month come from the ``container=...`` and ``landing_month=...`` partition folders in its
    path, falling back to the default container and the month of its modification time. If a document is delivered more
    than once, the most recently modified file takes precedence, regardless of which run loads it.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        target: str,
        layout: Layout = POLICY_LAYOUT,
    ):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.target = target
        self.layout = layout
        table_names = ("landing_files", "landing_log", "landing_run")
        self.files, self.log, self._started = (
            get_output_table(spark, target, name) for name in table_names
        )

    def run(self) -> int:
        """Load all unprocessed files, or resume an interrupted run, and return the run number.

        Unreadable files are flagged in ``files``, reported in a warning, and retried on every later run.
        """
        self.files.create_if_missing(to_struct_type(FILE_SCHEMA), _RUN_PARTITIONING)
        run_number = len(self.log.partitions()) + 1
        checkpoint = self._started.describe()
        is_resumed = bool(checkpoint) and checkpoint.notes["run"] == run_number
        readable_files = self.files.read().where("is_readable")
        if is_resumed:
            pending_files = readable_files.where(f"run = {run_number}").select("file")
        else:
            all_files = list_landing_files(self.spark, self.landing)
            pending_files = all_files.join(
                readable_files.where(f"run < {run_number}"), "file", "left_anti"
            )

        with staged(pending_files) as pending_files, self._opened(pending_files) as (
            raw_df,
            raw_by_container,
        ):
            containers = list(raw_by_container)
            if not is_resumed:
                self._record_files(run_number, pending_files, raw_df)
                self._started.replace(
                    self._arrivals(_extract_deliveries(raw_df), containers),
                    notes={"run": run_number},
                )
            elif unreadable := pending_files.subtract(
                raw_df.select("file").distinct()
            ).first():
                raise OSError(
                    f"run {run_number} cannot be finished, as {unreadable.file} has become unreadable"
                )
            run_concurrently(
                self.spark,
                [
                    partial(self._upsert, df, name)
                    for name, df in raw_by_container.items()
                ],
            )

        policy_counts = (
            self._stored_ids(containers)
            .groupBy("container")
            .agg(F.expr("count(*) AS stored_policies"))
        )
        _write_run_partition(
            self.log,
            self._started.read().join(policy_counts, "container"),
            LOG_SCHEMA,
            run_number,
        )
        return run_number

    @contextmanager
    def _opened(
        self, pending_files: DataFrame
    ) -> Iterator[tuple[DataFrame, dict[str, DataFrame]]]:
        """Stage the files as Parquet and yield their contents, both combined and per container.

        Each container is staged separately, so reading one does not scan the others. Each file is opened once, and
        file names are fetched to the driver in bounded batches.
        """

        def stage_files(path: str, files: list[str]) -> None:
            open_landing_files(self.spark, self.landing, files).write.parquet(
                path, mode="append"
            )

        file_iterator = pending_files.select(
            _container_from_path(), "file"
        ).toLocalIterator()
        with staging_folder(self.spark, "landed") as folder:
            staging_paths: dict[str, str] = {}
            while batch := list(islice(file_iterator, FILES_PER_READ)):
                files_by_path = defaultdict(list)
                for container, file in batch:
                    path = staging_paths.setdefault(
                        container, f"{folder}/{len(staging_paths)}"
                    )
                    files_by_path[path].append(file)
                run_concurrently(
                    self.spark,
                    [
                        partial(stage_files, path, files)
                        for path, files in files_by_path.items()
                    ],
                )
            yield self._read_opened(str(folder)), {
                name: self._read_opened(path) for name, path in staging_paths.items()
            }

    def _read_opened(self, folder: str) -> DataFrame:
        modified_date = F.expr(
            "date_from_unix_date(int(unix_seconds(modified) DIV 86400))"
        )
        partition_columns = {
            "container": _container_from_path(),
            "landing_month": truncate_to_month(
                F.coalesce(
                    extract_partition_value("landing_month").try_cast("date"),
                    modified_date,
                )
            ),
        }
        return (
            self.spark.read.schema(_RAW_DELIVERY_SCHEMA)
            .parquet(folder, recursiveFileLookup=True)
            .withColumns(partition_columns)
        )

    def _record_files(
        self, number: int, pending_files: DataFrame, raw_df: DataFrame
    ) -> None:
        delivery_counts = raw_df.groupBy("file").agg(
            F.expr("count(landing_id) AS deliveries")
        )
        file_statuses = pending_files.join(delivery_counts, "file", "left").withColumn(
            "is_readable", F.isnotnull("deliveries")
        )
        _write_run_partition(self.files, file_statuses, FILE_SCHEMA, number)
        unreadable_files = self.files.read().where(
            f"run = {number} AND NOT is_readable"
        )
        unreadable_count, example_file = unreadable_files.selectExpr(
            "count(*)", "min(file)"
        ).first()
        if unreadable_count:
            logger.warning(
                "%d files are unreadable, such as %s; see %s",
                unreadable_count,
                example_file,
                self.files.folder,
            )

    def _arrivals(self, deliveries: DataFrame, containers: list[str]) -> DataFrame:
        """Count a run's documents, distinct ids and new ids. New ids can only be identified before the first upsert."""
        counts_by_id = (
            documents(deliveries)
            .groupBy("container", "landing_month", "policy_ref")
            .count()
        )
        # Force a sort-merge join: one column of a wide table looks small enough to broadcast, even with millions of ids.
        existing_ids = (
            self._stored_ids(containers)
            .withColumn("is_known", F.lit(True))
            .hint("merge")
        )
        return (
            counts_by_id.join(existing_ids, ["container", "policy_ref"], "left")
            .groupBy("container", "landing_month")
            .agg(
                F.expr("sum(count) AS documents"),
                F.expr("count(*) AS ids"),
                F.expr("count_if(is_known IS NULL) AS new_ids"),
            )
        )

    def _upsert(self, raw_df: DataFrame, container: str) -> None:
        load_documents(
            _extract_deliveries(raw_df),
            self.layout,
            container_path(self.target, container),
        )

    def _stored_ids(self, containers: list[str]) -> DataFrame:
        def read_ids(container: str) -> DataFrame:
            folder = container_path(self.target, container)
            root_df = read_loaded(
                self.spark, self.layout, folder, self.layout.root.name
            )
            return root_df.select(
                F.lit(container).alias("container"),
                F.col(DOCUMENT_KEY).alias("policy_ref"),
            )

        return (
            union_by_name(*map(read_ids, containers))
            if containers
            else read_ids(DEFAULT_CONTAINER).limit(0)
        )


def load_landing_folder(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the unprocessed files under the folder ``source`` into the policy tables.

    Returns the log of all runs, with counts per run, container and landing month: documents loaded, distinct ids, new
    ids, and policies stored after the run. ``landing_files`` lists the files that each run loaded or could not read.
    """
    loader = LandingLoader(
        spark, source, target or new_scratch_path(spark, "policy_tables")
    )
    loader.run()
    return loader.log.read()


def _container_from_path() -> Column:
    return F.coalesce(extract_partition_value("container"), F.lit(DEFAULT_CONTAINER))


def _extract_deliveries(raw_df: DataFrame) -> DataFrame:
    return ensure_min_parallelism(raw_df).where("landing_id IS NOT NULL")


def _write_run_partition(
    table: StoredTable, rows: DataFrame, schema: str, number: int
) -> None:
    """Overwrite a run's partition. It is created even when empty, because its presence marks the run as logged."""
    table.replace_partitions(
        conform_to_schema(rows.withColumn("run", F.lit(number)), schema),
        _RUN_PARTITIONING,
        [number],
    )
