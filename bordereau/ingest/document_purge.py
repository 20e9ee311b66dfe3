"""Purge documents from all the tables they were shredded into."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently
from bordereau.ingest.deliveries import split_by_landing_date
from bordereau.ingest.layout import DOCUMENT_KEY
from bordereau.ingest.loader import read_loaded
from bordereau.ingest.policy_layout import POLICY_LAYOUT
from bordereau.ingest.policy_load import (
    CURRENT_CONTAINER,
    DEFAULT_CONTAINER,
    container_path,
    load_containers,
    list_containers,
)
from bordereau.operators.joins import distinct_keys_with_flag, union_by_name
from bordereau.operators.merge import delete_keys_from_tables
from bordereau.sources.scratch import new_scratch_path, staged
from bordereau.sources.store import get_output_table, stored_tables
from bordereau.sources.tables import read_named_table, read_table

COUNTED_TABLES = "Policy TotalPremium FeesAndTaxes PolicyStatusHistory Payplan_Installments Risks_Properties".split()

_DOCUMENT_KEY_COLUMNS = ["container", "policy_ref"]


def purge_documents(
    spark: SparkSession, target: str, keys: DataFrame
) -> dict[tuple[str, str], int]:
    """Delete the documents in ``keys`` from every table under ``target``; return row counts by (container, table).

    ``keys`` can be any size. It must have a ``policy_ref`` column; without a ``container`` column, the documents are
    deleted from all containers. A document's rows are in a single partition of each table, and only affected partitions
    are rewritten. If the keys match dozens of stored documents per partition, the lookup is skipped and all partitions
    are rewritten. To complete an interrupted purge, rerun it with the same keys. Deliveries stay marked as loaded, so
    later loads do not restore the rows, but a new delivery of a purged document is loaded as usual.
    """
    with staged(keys.dropna(subset="policy_ref")) as keys:

        def purge_container(container: str) -> dict[tuple[str, str], int]:
            tables = stored_tables(spark, container_path(target, container))
            names_root_first = sorted(
                tables, key=lambda name: name != POLICY_LAYOUT.root.name
            )
            keyed_tables = {
                name: tables[name]
                for name in names_root_first
                if DOCUMENT_KEY in tables[name].schema().names
            }
            container_keys = (
                keys.where(F.col("container") == container)
                if "container" in keys.columns
                else keys
            )
            deleted_counts = delete_keys_from_tables(
                list(keyed_tables.values()), container_keys.select("policy_ref")
            )
            return {
                (container, name): count
                for name, count in sorted(zip(keyed_tables, deleted_counts))
            }

        results = run_concurrently(
            spark,
            [
                partial(purge_container, container)
                for container in list_containers(spark, target)
            ],
        )
    return {table: count for result in results for table, count in result.items()}


def purge_stored_documents(
    spark: SparkSession, source: str, keys: str | None = None
) -> DataFrame:
    """Purge the documents listed in the table ``keys`` from the policy tables in ``source`` and report row counts."""
    if not keys:
        raise ValueError("name a table of the keys to purge")
    deleted_counts = purge_documents(spark, source, read_named_table(spark, keys))
    rows = [(*table, count) for table, count in deleted_counts.items()]
    return spark.createDataFrame(
        rows, "container string, table_name string, rows_purged bigint"
    )


def purge_and_reload_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    purged_on: date = date(2025, 6, 1),
    status: str = "Policy Cancelled",
) -> DataFrame:
    """Load the policy tables, purge the policies cancelled as of ``purged_on``, then load the later deliveries.

    Returns row counts per container and main table: initially loaded, purged, final, and restored by a new delivery.
    The keys and counts are persisted after each step, so a rerun on the same ``target`` resumes where this run stopped
    and never purges redelivered documents.
    """
    target = target or new_scratch_path(spark, "policy_tables")
    before_df, after_df = split_by_landing_date(
        read_table(spark, source, "policy_documents"), purged_on
    )
    purged_keys, pre_purge_counts, post_purge_counts = (
        get_output_table(spark, target, name)
        for name in ("purged_keys", "before_purge", "after_purge")
    )

    def count_rows(alias: str) -> DataFrame:
        return (
            _read_counted_tables(spark, target)
            .groupBy("container", "table_name")
            .agg(F.count("*").alias(alias))
        )

    load_containers(before_df, POLICY_LAYOUT, target)
    if not purged_keys.exists():
        pre_purge_counts.replace(count_rows("loaded"))
        purged_keys.replace(_find_documents_by_policy_status(spark, target, status))
    if not post_purge_counts.exists():
        purge_documents(spark, target, purged_keys.read())
        post_purge_counts.replace(count_rows("left"))
    load_containers(after_df, POLICY_LAYOUT, target)

    by_document = (
        _read_counted_tables(spark, target)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "table_name")
        .agg(F.expr("count(*) AS final"))
    )
    final_counts = by_document.join(
        distinct_keys_with_flag(
            purged_keys.read(), _DOCUMENT_KEY_COLUMNS, "was_purged"
        ),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )
    measures = {
        "rows_loaded": "loaded",
        "rows_purged": "coalesce(loaded, -left)",
        "rows_final": "final",
        "rows_returned": "if(was_purged, final, 0)",
    }

    def build_counts_sql(table: str) -> str:
        table_filter = f"FILTER (WHERE table_name = '{table}')"
        sums = (
            f"coalesce(sum({expr}) {table_filter}, 0) AS {name}"
            for name, expr in measures.items()
        )
        return f"('{table}' AS table_name, {', '.join(sums)})"

    table_counts = F.expr(
        f"array({', '.join(map(build_counts_sql, COUNTED_TABLES))}) AS tables"
    )
    by_container = (
        union_by_name(pre_purge_counts.read(), post_purge_counts.read(), final_counts)
        .groupBy("container")
        .agg(table_counts)
    )
    return by_container.selectExpr("container", "inline(tables)")


def _read_across_containers(
    spark: SparkSession, target: str, table_name: str, *columns: str
) -> DataFrame:
    return union_by_name(
        *(
            read_loaded(
                spark, POLICY_LAYOUT, container_path(target, container), table_name
            ).select(
                F.lit(container).alias("container"),
                F.col(DOCUMENT_KEY).alias("policy_ref"),
                *columns,
            )
            for container in list_containers(spark, target) or [DEFAULT_CONTAINER]
        )
    )


def _read_counted_tables(spark: SparkSession, target: str) -> DataFrame:
    tables = (
        _read_across_containers(spark, target, name).withColumn(
            "table_name", F.lit(name)
        )
        for name in COUNTED_TABLES
    )
    return union_by_name(*tables)


def _find_documents_by_policy_status(
    spark: SparkSession, target: str, status: str
) -> DataFrame:
    """Return the keys of all stored documents for policies whose current status is ``status``."""
    policies = _read_across_containers(
        spark, target, "Policy", "PolicyNumber", "PolicyStatus"
    )
    matching_policies = policies.where(
        (F.col("container") == CURRENT_CONTAINER) & (F.col("PolicyStatus") == status)
    )
    return policies.join(
        matching_policies.select("PolicyNumber"), "PolicyNumber", "left_semi"
    ).select(*_DOCUMENT_KEY_COLUMNS)
