"""Idempotent streaming sinks: replaying a micro-batch after a restart leaves the stored table unchanged."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bordereau.operators.merge import merge_distinct, replace_rows
from bordereau.sources.description import Partitioning
from bordereau.sources.scratch import staged
from bordereau.sources.store import StoredTable, Transform


def upsert_aggregates(
    aggregates_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    keep: Column | str = "true",
    by: Partitioning | None = None,
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation, and delete those that no longer satisfy ``keep``.

    The rows hold cumulative totals rather than deltas, which makes the write idempotent.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Stage the batch first: a merge reads it several times, and each read would update the streaming state again.
        with staged(batch_df) as staged_df:
            merge_distinct(
                table,
                staged_df,
                keys,
                lambda *args: replace_rows(*args).where(keep),
                by,
            )

    table.create_if_missing(aggregates_df.schema, by)
    return _build_foreach_batch_writer(aggregates_df, table, write_batch)


def append_deduplicated(
    df: DataFrame, table: StoredTable, enrich: Transform = lambda new_df: new_df
) -> DataStreamWriter:
    """Append each distinct row of a stream exactly once, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. This counts them with partial aggregation
    instead, and treats a row as new when its count in the current batch equals its cumulative count.
    """
    counts_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts_df = batch_df.groupBy(*df.columns).agg(
            F.expr("sum(_copies) AS _earlier")
        )
        write_micro_batch(
            table,
            enrich(prior_counts_df.where("_earlier = 0").drop("_earlier")),
            batch_id,
        )

    table.create_if_missing(enrich(df).schema)
    return _build_foreach_batch_writer(
        counts_df.union(df.withColumn("_copies", F.lit(-1))), table, write_batch
    )


def append_all(df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Append every row of a stream exactly once."""
    table.create_if_missing(df.schema)
    return _build_foreach_batch_writer(
        df,
        table,
        lambda batch_df, batch_id: write_micro_batch(table, batch_df, batch_id),
    )


def write_micro_batch(
    table: StoredTable,
    batch_df: DataFrame,
    batch_id: int,
    notes: Mapping[str, object] | None = None,
) -> None:
    """Write a micro-batch as its own partition. An already written batch is still computed, to update the streaming state."""
    if (table.folder / f"batch={batch_id}").exists():
        batch_df.write.save(format="noop", mode="append")
    else:
        table.replace_partitions(
            batch_df, Partitioning("batch", str(batch_id)), [batch_id], notes=notes
        )


def _build_foreach_batch_writer(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{table.work}/checkpoint")
