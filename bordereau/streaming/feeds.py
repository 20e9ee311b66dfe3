"""File-based streaming sources, and replay of static tables through streaming queries."""

import math
from collections.abc import Callable, Sequence
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from bordereau.session import clone_session
from bordereau.sources.paths import SharedPath

# Takes one streaming DataFrame per table and returns the stream writers to start.
Pipeline = Callable[..., Sequence[DataStreamWriter]]


def read_feed(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files that arrive at any depth under ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def catch_up(writers: Sequence[DataStreamWriter]) -> None:
    """Start the queries from their checkpoints, process all available data, and stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    source_dfs: Sequence[DataFrame],
    pipeline: Pipeline,
    feeds_root: SharedPath,
    batches_per_run: Sequence[int] = (2, 1),
    arrivals: Sequence[Column] | None = None,
) -> None:
    """Replay static tables through a streaming pipeline, stopping and resuming the queries between runs.

    ``arrivals`` holds one expression per table that assigns each row a zero-based batch index; by default, rows are
    assigned randomly. Batches are delivered to directories under ``feeds_root``. Rows that an earlier replay
    delivered there are skipped.
    """
    spark = source_dfs[0].sparkSession
    with feeds_root.temporary_folder("_waiting") as staging_dir:
        for index, df in enumerate(source_dfs):
            if feeds_root.count(f"{index}/*"):
                delivered_df = spark.read.schema(df.schema).parquet(
                    f"{feeds_root}/{index}", recursiveFileLookup=True
                )
                df = df.exceptAll(delivered_df)
            batch_index = (
                arrivals[index]
                if arrivals
                else F.floor(F.rand(seed=index) * sum(batches_per_run))
            )
            df.withColumn("delivery", batch_index).write.parquet(
                f"{staging_dir}/{index}", partitionBy="delivery"
            )

        stream_session = _cap_shuffle_partitions(
            spark, staging_dir.count("*/*/*.parquet")
        )
        batch_counter = count()
        for num_batches in batches_per_run:
            streams, batch_indexes = [], list(islice(batch_counter, num_batches))
            for index, df in enumerate(source_dfs):
                feed_dir = feeds_root / str(index)
                num_files = _deliver_files(
                    staging_dir / str(index), feed_dir, batch_indexes
                )
                streams.append(
                    read_feed(
                        stream_session,
                        str(feed_dir),
                        df.schema,
                        max(math.ceil(num_files / num_batches), 1),
                    )
                )
            catch_up(pipeline(*streams))


def _deliver_files(
    staging_dir: SharedPath, feed_dir: SharedPath, batch_indexes: list[int]
) -> int:
    """Move the given staged batches into the feed directory and return the number of Parquet files moved."""
    feed_dir.make_folder()
    num_files = 0
    for batch_dir in (
        staging_dir / f"delivery={batch_index}" for batch_index in batch_indexes
    ):
        if batch_dir.exists():
            num_files += batch_dir.count("*.parquet")
            batch_dir.rename(feed_dir / f"delivery-{feed_dir.count('delivery-*')}")
    return num_files


def _cap_shuffle_partitions(spark: SparkSession, num_files: int) -> SparkSession:
    """Clone the session with at most ``num_files`` shuffle partitions, as Spark never coalesces state partitions."""
    config_key = "spark.sql.shuffle.partitions"
    return clone_session(
        spark,
        {config_key: str(max(min(int(spark.conf.get(config_key)), num_files), 1))},
    )
