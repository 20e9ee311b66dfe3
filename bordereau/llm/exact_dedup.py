"""Incremental exact deduplication of an append-only folder of documents, using stateful Structured Streaming.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. For every digest
seen, RocksDB stores the id and locator (file and row index) of the first document with that digest, but never the text.
There is no watermark, so state never expires. A later document with the same digest is a candidate duplicate: both
texts are fetched by locator and compared in full. Only DataFrame functions are used; no Python runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.llm.corpus import (
    GROUP_SALT_BUCKETS,
    alias_passthrough_columns,
    collapse_whitespace,
    add_group_aggregates,
)
from bordereau.session import with_settings
from bordereau.sources.paths import SharedPath
from bordereau.sources.scratch import materialize_sized, session_folder, staged

BATCH_BYTES = 16 * 1024**3
MAX_BROADCAST_BYTES = 32 * 1024**2

_HITS_PER_SLICE = 64
_LOCATOR_TYPE = "struct<file: string, row: long>"
_FILE_BUCKETS = 2**16
# The number of bits in a Spark bitmap.
_BLOCK_ROWS = 32_768
_BLOCK_SQL = f"struct(locator.file, locator.row DIV {_BLOCK_ROWS} AS number) AS block"
_DEDUP_RESULT_SCHEMA = f"doc_id long, locator {_LOCATOR_TYPE}, digest binary, original_id long, original {_LOCATOR_TYPE}, differing_text string"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk that it never uses.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class DedupLedger:
    """Deduplication state for the Parquet files at ``feed``, stored in ``folder``. Files may be added, not modified."""

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.feed = feed
        self.digest = digest
        self.folder = SharedPath(spark, folder)

    def catch_up(self, batch_bytes: int = BATCH_BYTES) -> None:
        """Process new files in micro-batches of ``batch_bytes``. Call again to resume after a failure."""
        (self.folder / "verdicts").make_folder()
        reader = self.spark.readStream.schema(self.spark.read.parquet(self.feed).schema)
        reader = reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        # The streaming file source only accepts a single file if its name is given as a glob pattern.
        parent, slash, name = self.feed.rstrip("/").rpartition("/")
        is_folder = SharedPath(self.spark, self.feed).is_folder()
        documents = reader.parquet(
            self.feed if is_folder else f"{parent}{slash}{{{name}}}"
        )
        writer = (
            self._arrivals_and_state(documents)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/state")
            .foreachBatch(self._record)
            .trigger(availableNow=True)
        )
        with with_settings(self.spark, _ROCKSDB_STATE_CONF):
            query = writer.start()
        query.awaitTermination()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` for each processed row.

        Exactly one row is kept per duplicate group, even if rows or ids repeat: the one with the smallest id, with
        ties broken by file and row order. Null ids sort last.
        """
        results = self.spark.read.schema(_DEDUP_RESULT_SCHEMA).parquet(
            f"{self.folder}/verdicts", recursiveFileLookup=True
        )
        grouped = add_group_aggregates(
            results.selectExpr(
                "doc_id",
                "digest",
                "locator",
                "struct(original, differing_text) AS copy_of",
            ),
            ["copy_of"],
            keeper=F.expr("min(struct(doc_id IS NULL, doc_id, locator))"),
            group_size=F.count("*"),
        )
        return grouped.selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "digest",
            "locator",
        )

    def _arrivals_and_state(self, documents: DataFrame) -> DataFrame:
        """Union each micro-batch's documents with the state of their digests. Both branches reuse one shuffle."""
        document = F.struct(
            F.col("doc_id").cast("long").alias("doc_id"), _row_locator(documents)
        ).alias("document")
        new_docs = documents.select(
            document, self.digest(_normalize_text()).alias("digest")
        ).repartition("document")
        # In a stream, current_timestamp() is the logged micro-batch start time, so the first-seen document is retained.
        state = (
            new_docs.withColumn("arrived_at", F.current_timestamp())
            .groupBy("digest")
            .agg(
                F.expr("min(struct(arrived_at, document)) AS first"),
                F.expr("count(*) AS seen"),
            )
            .select("first.document", "digest", "seen")
        )
        return new_docs.unionByName(state, allowMissingColumns=True)

    def _record(self, batch_df: DataFrame, number: int) -> None:
        """Write a micro-batch's results idempotently. A replayed batch is still computed to update the state store."""
        output_path = self.folder / f"verdicts/batch-{number:010d}"
        with self.folder.temporary_folder("draft") as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/batch")
            if not output_path.exists():
                staged_df = self.spark.read.schema(batch_df.schema).parquet(
                    f"{staging_dir}/batch"
                )
                self._write_verdicts(
                    staged_df.select("document.*", "digest", "seen"),
                    staging_dir / "verdicts",
                )
                (staging_dir / "verdicts").rename(output_path)

    def _write_verdicts(self, batch_df: DataFrame, target: SharedPath) -> None:
        state = batch_df.where("seen IS NOT NULL").selectExpr(
            "digest", "doc_id AS original_id", "locator AS original", "seen"
        )
        new_docs = batch_df.where("seen IS NULL").selectExpr(
            "doc_id",
            "locator",
            "digest",
            f"pmod(xxhash64(locator), {GROUP_SALT_BUCKETS}) AS slice",
        )
        # Salt the join: replicate each digest's state per salt (``slice``) so no task gets a whole duplicate group.
        salted_state = (
            new_docs.groupBy("digest")
            .agg(F.expr("collect_set(slice) AS slice"))
            .join(state, "digest")
        )
        matched = (
            new_docs.join(
                salted_state.withColumn("slice", F.explode("slice")),
                ["digest", "slice"],
            )
            .withColumn("slice", F.expr(f"slice % ceil(seen / {_HITS_PER_SLICE})"))
            .drop("seen")
        )
        with staged(matched) as staged_df:
            originals = staged_df.where("locator = original").withColumn(
                "differing_text", F.lit(None).cast("string")
            )
            compared = self._compare(staged_df.where("locator != original"))
            originals.unionByName(compared).drop("slice").write.parquet(str(target))

    def _compare(self, candidates: DataFrame) -> DataFrame:
        """Add ``differing_text``: null for a true duplicate, else the text, which disambiguates a hash collision."""
        bitmaps = _build_row_bitmaps(
            candidates.selectExpr("explode(array(locator, original)) AS locator")
        )
        # Filtering on the files' hash buckets lets Spark prune the other files, however large the input grows.
        bucket_sql = f"pmod(hash({{}}.file), {_FILE_BUCKETS})".format
        buckets = [
            "NULL",
            *(
                str(bucket)
                for (bucket,) in bitmaps.selectExpr(bucket_sql("block"))
                .distinct()
                .collect()
            ),
        ]
        source_df = self.spark.read.parquet(self.feed)
        pruned_df = source_df.select(_row_locator(source_df), "text").where(
            f"{bucket_sql('locator')} IN ({', '.join(buckets)})"
        )
        fetched = _flag_rows_in_bitmaps(pruned_df, bitmaps).where("marked")
        texts = materialize_sized(
            fetched.select("locator", _normalize_text().alias("text"))
        )
        original_texts = (
            candidates.groupBy("original")
            .agg(F.expr("collect_set(slice) AS slice"))
            .join(texts.toDF("original", "original_text"), "original")
            .withColumn("slice", F.explode("slice"))
        )
        case_sql = "CASE WHEN text = original_text THEN NULL WHEN text != original_text THEN text"
        return (
            candidates.join(texts, "locator", "left")
            .join(original_texts, ["original", "slice"], "left")
            .withColumn(
                "differing_text",
                F.expr(f"{case_sql} ELSE raise_error('a judged file is gone') END"),
            )
            .drop("text", "original_text")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text using a ``DedupLedger``, leaving all columns unchanged."""
    spark = docs.sparkSession
    folder = session_folder(spark, "exact-dedup")
    alias_passthrough_columns(docs).write.parquet(f"{folder}/feed")
    ledger = DedupLedger(spark, f"{folder}/feed", f"{folder}/ledger")
    ledger.catch_up()
    source_df = spark.read.parquet(ledger.feed)
    flagged_df = _flag_rows_in_bitmaps(
        source_df.select("*", _row_locator(source_df)),
        _build_row_bitmaps(ledger.groups().where("NOT kept")),
    )
    return flagged_df.where("NOT marked").select(*source_df.columns).toDF(*docs.columns)


def _normalize_text() -> Column:
    return collapse_whitespace(F.coalesce("text", F.lit("")))


def _row_locator(source_df: DataFrame) -> Column:
    """Return a row's file path and index, without the URI scheme, which streaming and batch reads format differently."""
    metadata = source_df.metadataColumn("_metadata")
    file = F.regexp_replace(metadata["file_path"], "^[^/]*/+", "")
    return F.struct(file.alias("file"), metadata["row_index"].alias("row")).alias(
        "locator"
    )


def _build_row_bitmaps(locators: DataFrame) -> DataFrame:
    """Encode a set of locators as one bitmap ``mask`` per ``block`` of a file's rows, using about one bit per row."""
    mask = F.expr(f"bitmap_construct_agg(locator.row % {_BLOCK_ROWS}) AS mask")
    return materialize_sized(locators.groupBy(F.expr(_BLOCK_SQL)).agg(mask))


def _flag_rows_in_bitmaps(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``marked``: whether the row's bit is set. Broadcast the bitmaps if small enough, to avoid shuffling text."""
    (size_bytes,) = bitmaps.selectExpr(
        "coalesce(sum(octet_length(block.file) + length(mask) + 64), 0)"
    ).first()
    lookup_df = F.broadcast(bitmaps) if size_bytes <= MAX_BROADCAST_BYTES else bitmaps
    joined = rows.selectExpr("*", _BLOCK_SQL).join(lookup_df, "block", "left")
    byte_sql = f"int(conv(hex(substring(mask, int(locator.row % {_BLOCK_ROWS} DIV 8) + 1, 1)), 16, 10))"
    return joined.withColumn(
        "marked", F.expr(f"getbit({byte_sql}, int(locator.row % 8)) <=> 1")
    )
