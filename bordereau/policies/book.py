"""Bucketed policy version, vehicle and coverage tables that reports can join without a shuffle.

All three tables are bucketed by ``policy_ref`` and registered in the catalog. Fleet policies would skew the bucket
sizes, so the few versions with too many rows (hot keys) are stored in a separate partition. Rows in that partition
are distributed evenly across tasks and joined to their versions with a broadcast join.
"""

import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently
from bordereau.functions.text import quoted
from bordereau.operators.joins import union_by_name
from bordereau.operators.skew import HotKeys, find_hot_keys
from bordereau.session import clone_session
from bordereau.sources.catalog import publish_database
from bordereau.sources.description import BucketSpec, Partitioning
from bordereau.sources.paths import input_bytes
from bordereau.sources.scratch import new_scratch_path
from bordereau.sources.store import StoredTable, get_output_table
from bordereau.sources.tables import read_table, read_tables

# Table name -> columns that its files are sorted by.
BOOK_TABLES = {
    "policy_versions": ("policy_ref",),
    "vehicles": ("policy_ref", "unit_id"),
    "vehicle_coverages": ("policy_ref", "unit_id", "name"),
}
CLUSTER_BYTES = 128 * 1024 * 1024
MAX_CLUSTERS = 2**16

_NO_FLEETS_SQL = f"int({HotKeys().condition})"


class BookPart(NamedTuple):
    """One partition of the policy book. ``is_fleet`` is its SQL predicate, set only for the fleet partition."""

    versions: DataFrame
    vehicles: DataFrame
    lines: DataFrame
    is_fleet: str | None = None

    def with_versions(
        self, df: DataFrame, lookup_df: DataFrame | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to this partition's versions, or to ``lookup_df``, which must have one row per ``policy_ref``."""
        right_df = self.versions if lookup_df is None else lookup_df
        return df.join(
            F.broadcast(right_df.where(self.is_fleet)) if self.is_fleet else right_df,
            "policy_ref",
            how,
        )


class PolicyBook:
    """Reader for the tables that ``store_policy_book`` wrote to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        # By default, Spark shuffles joins on (policy_ref, unit_id) even though policy_ref already co-locates the rows.
        self.session = clone_session(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        )
        self._tables = [
            get_output_table(self.session, folder, name) for name in BOOK_TABLES
        ]
        layouts = [table.describe() for table in self._tables]
        if not all(
            layout and layout.clusters and layout.notes == layouts[0].notes
            for layout in layouts
        ):
            raise FileNotFoundError(
                f"{folder} holds no complete policy book; store it again"
            )
        self._by, self.database = layouts[0].by, publish_database(self.session, folder)

    @property
    def versions(self) -> DataFrame:
        return self._tables[0].read()

    def combine(self, transform: Callable[[BookPart], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the non-fleet and fleet partitions and union the results.

        In the non-fleet partition, joins and aggregations whose keys include ``policy_ref`` need no shuffle.
        """
        catalog_dfs = (
            self.session.table(f"{quoted(self.database)}.{name}")
            for name in BOOK_TABLES
        )
        parts = [
            BookPart(
                *(
                    df.where(f"{self._by.name} = 0").drop(self._by.name)
                    for df in catalog_dfs
                )
            )
        ]
        if self._by.value != _NO_FLEETS_SQL:
            fleet_dfs = (table.read([self._by.folder(1)]) for table in self._tables)
            parts.append(BookPart(*fleet_dfs, is_fleet=f"{self._by.value} = 1"))
        return union_by_name(*map(transform, parts))


def write_policy_book(
    versions: DataFrame, vehicles: DataFrame, coverages: DataFrame, folder: str
) -> None:
    """Overwrite the three tables in ``folder``, sizing the bucket count for the largest one.

    The tables share an ``edition`` ID, so readers can detect an interrupted write that left some of them stale.
    """
    spark = versions.sparkSession
    dfs = dict(zip(BOOK_TABLES, (versions, vehicles, coverages)))
    hot_keys = find_hot_keys(
        union_by_name(vehicles.select("policy_ref"), coverages.select("policy_ref")),
        ["policy_ref"],
    )
    partitioning = Partitioning(
        "is_fleet", f"int({hot_keys.condition})", ("policy_ref",)
    )
    required_buckets = max(map(input_bytes, dfs.values())) // CLUSTER_BYTES + 1
    num_buckets = min(
        max(required_buckets, spark.sparkContext.defaultParallelism), MAX_CLUSTERS
    )
    metadata = {"edition": uuid.uuid4().hex}

    def write_table(
        table: StoredTable, df: DataFrame, sort_cols: tuple[str, ...]
    ) -> None:
        # Each bucket is written as one file by one task; only fleet rows are salted across all tasks.
        salt_sql = f"string(xxhash64({', '.join(sort_cols)}, spark_partition_id()))"
        salted_df = df.withColumn(
            "_task", F.expr(f"if({hot_keys.condition}, {salt_sql}, policy_ref)")
        )
        bucket_spec = BucketSpec("policy_ref", num_buckets, sort_cols)
        table.replace(
            salted_df.repartition(num_buckets, "_task").drop("_task"),
            partitioning,
            bucket_spec,
            notes=metadata,
        )

    writes = (
        partial(
            write_table,
            get_output_table(spark, folder, name),
            dfs[name],
            BOOK_TABLES[name],
        )
        for name in dfs
    )
    run_concurrently(spark, writes)


def store_policy_book(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write versions, vehicles and coverage lines as catalog tables bucketed by ``policy_ref``.

    The code lists are copied too, so a report that needs no other table can use ``catalog:<database>`` as its
    source. Returns each table's ``full_name``, row count and distinct version count.
    """
    target = target or new_scratch_path(spark, "policy_book")
    database = publish_database(spark, target, database)
    write_policy_book(*read_tables(spark, source, *BOOK_TABLES), target)
    get_output_table(spark, target, "code_lists").replace(
        read_table(spark, source, "code_lists")
    )

    def summarize_table(name: str) -> DataFrame:
        labels = F.lit(name).alias("table_name"), F.lit(f"{database}.{name}").alias(
            "full_name"
        )
        counts = F.expr("count(*) AS row_count"), F.expr(
            "count(DISTINCT policy_ref) AS versions"
        )
        return get_output_table(spark, target, name).read().agg(*labels, *counts)

    return union_by_name(*map(summarize_table, BOOK_TABLES))
