"""Corpus table readers and DataFrame transformations shared by several operators."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import ensure_min_parallelism
from bordereau.sources.tables import get_table_path

# Salting spreads one group's join across up to this many tasks. Adaptive query execution may split them further.
GROUP_SALT_BUCKETS = 1024


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(source, table_name))


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_parallelism(read_corpus_table(spark, source, "documents"))


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` by position, to avoid collisions with intermediate columns."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"other_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips runs that are already a single space."""
    return F.regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` computed over all rows with the same non-null ``keys``. Scans ``df`` twice.

    A window function would move each group into a single task. Instead, this partially aggregates before the shuffle
    and joins the results back on a salted key, so it tolerates arbitrary skew. Both sides of the join grow with
    ``df`` and are far larger in memory than Spark estimates, so neither is broadcast.
    """
    salted_df = df.withColumn(
        "_slice", F.pmod(F.xxhash64(*df.columns), GROUP_SALT_BUCKETS)
    )
    aggregated_df = (
        salted_df.groupBy(*keys)
        .agg(
            F.collect_set("_slice").alias("_slice"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .withColumn("_slice", F.explode("_slice"))
    )
    return salted_df.join(aggregated_df.hint("merge"), [*keys, "_slice"]).drop("_slice")
