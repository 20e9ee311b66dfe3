"""On-disk store of token ids in raw payload shards, with a minimal perfect hash index for lookup by document key.

A store directory contains:

- ``payload/<shard>.ids``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Read in file name order, the shards contain the documents in ascending ``doc_id`` order.
- ``index/<part>.mph``: the key count (int64), the perfect hash pilots, and one ``SLOT_DTYPE`` record per key.
- ``keys``: a Parquet table of the stored keys, since the index contains only their fingerprints.
- ``store.json``: the token id width and the number of index partitions. Written last, as the commit marker.

A key consists of a ``doc_id`` and an ``occurrence``, which is 1 unless the id is duplicated. A lookup takes one pilot
read, one slot read and one payload read, regardless of the size of the store.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.llm.batches import ship_package, iter_text_slices, sanitize_text
from bordereau.llm.corpus import select_id_and_text
from bordereau.llm.perfect_hash import (
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.tokens import text_encoder
from bordereau.operators.ordering import sequence_rows
from bordereau.sources.paths import SharedPath
from bordereau.sources.scratch import materialize_sized

SHARD_TOKENS = 2**28
KEYS_PER_PART = 250_000
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n_tokens", "<i8"),
    ]
)

# Requested documents that start in the same block of this many tokens are fetched with a single read.
_READ_BLOCK_TOKENS = 2**20


@dataclass(frozen=True)
class TokenStore:
    """Handle to a fully written token store at ``uri``."""

    uri: str
    id_bytes: int
    parts: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        path = SharedPath(spark, folder)
        return cls(path.uri(), **json.loads((path / "store.json").read_text()))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up ``keys`` and return ``doc_id``, ``occurrence``, ``start`` and ``ids`` for each key found.

        ``start`` is the total token count of all preceding documents, and ``ids`` is a binary column of little-endian
        unsigned 32-bit integers. ``occurrence`` defaults to 1 if the column is missing. The 64-bit fingerprint check
        has a false positive probability of 2 ** -64 for an unknown key.
        """
        ship_package(keys.sparkSession)
        occurrence = F.col("occurrence") if "occurrence" in keys.columns else F.lit(1)
        lookup_keys = keys.select(
            F.col("doc_id").cast("long"), occurrence.cast("long").alias("occurrence")
        )
        locations = (
            self._hashed(lookup_keys)
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                self._locate,
                "doc_id long, occurrence long, "
                + ", ".join(f"{n} long" for n in SLOT_DTYPE.names),
            )
        )
        return (
            locations.withColumn("block", F.expr(f"start DIV {_READ_BLOCK_TOKENS}"))
            .repartition("block")
            .sortWithinPartitions("start")
            .mapInArrow(
                self._read_payloads,
                "doc_id long, occurrence long, start long, ids binary",
            )
        )

    def _hashed(self, keys: DataFrame) -> DataFrame:
        key_expr = "concat_ws(':', occurrence, doc_id)"
        return keys.withColumns(
            {
                "key_hash": F.expr(f"xxhash64(1, {key_expr})"),
                "fingerprint": F.expr(f"xxhash64(2, {key_expr})"),
                "part": F.expr(f"pmod(xxhash64(3, {key_expr}), {self.parts})"),
            }
        )

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_column(batches, "part"):
            hashes, fingerprints = _key_hashes(batch)
            filesystem, path = self._index_file(batch["part"][0].as_py())
            with filesystem.open_input_file(path) as index_file:
                key_count = int.from_bytes(index_file.read_at(8, 0), "little")
                if not key_count:
                    continue
                pilots = _read_records(
                    index_file, 8, np.dtype("<i4"), compute_buckets(hashes, key_count)
                )
                slots = _read_records(
                    index_file,
                    8 + 4 * bucket_count(key_count),
                    SLOT_DTYPE,
                    compute_slots(hashes, fingerprints, pilots, key_count),
                )
            columns = {name: batch[name] for name in ("doc_id", "occurrence")} | {
                n: slots[n] for n in SLOT_DTYPE.names
            }
            yield pa.record_batch(columns).filter(
                slots["fingerprint"] == fingerprints.view(np.int64)
            )

    def _read_payloads(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_column(
            _split_batches_by_column(batches, "block"), "shard"
        ):
            offsets = batch["offset"].to_numpy()
            lengths = batch["n_tokens"].to_numpy()
            filesystem, path = self._shard_file(batch["shard"][0].as_py())
            with filesystem.open_input_file(path) as shard_file:
                start_byte, end_byte = (
                    offsets[0] * self.id_bytes,
                    (offsets[-1] + lengths[-1]) * self.id_bytes,
                )
                payload = shard_file.read_at(end_byte - start_byte, start_byte)
            ids = RaggedArray.cut(
                np.frombuffer(payload, f"<u{self.id_bytes}").astype("<u4"),
                offsets - offsets[0],
                lengths,
            )
            yield batch.select(["doc_id", "occurrence", "start"]).append_column(
                "ids", ids.to_bytes()
            )

    def _write_shards(
        self,
        partition_id: int,
        encoded: Iterable[tuple[pa.Array, RaggedArray]],
        shard_tokens: int,
    ) -> Iterator[pa.RecordBatch]:
        """Write one partition's documents to shards of about ``shard_tokens`` tokens and yield their locations."""
        tokens_written = 0
        for shard_index, batches in groupby(
            encoded, lambda _: tokens_written // shard_tokens
        ):
            shard = partition_id << 32 | shard_index
            offset = 0
            with _open_atomic_file(*self._shard_file(shard)) as file:
                for doc_ids, ids in batches:
                    file.write(ids.values.astype(f"<u{self.id_bytes}"))
                    locations = {
                        "shard": np.full(len(ids), shard),
                        "offset": offset + ids.offsets[:-1],
                    }
                    yield pa.record_batch(
                        {"doc_id": doc_ids, **locations, "n_tokens": ids.lengths}
                    )
                    offset, tokens_written = offset + len(
                        ids.values
                    ), tokens_written + len(ids.values)

    def _write_index_part(self, part: int, entries: pa.Table) -> None:
        hashes, fingerprints = _key_hashes(entries)
        key_count = len(entries)
        pilots = find_pilots(hashes, fingerprints)
        slots = np.zeros(key_count, SLOT_DTYPE)
        slot_indices = compute_slots(
            hashes, fingerprints, pilots[compute_buckets(hashes, key_count)], key_count
        )
        for name in SLOT_DTYPE.names:
            slots[name][slot_indices] = entries[name].to_numpy()
        with _open_atomic_file(*self._index_file(part)) as file:
            file.write(
                key_count.to_bytes(8, "little") + pilots.tobytes() + slots.tobytes()
            )

    def _shard_file(self, shard: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(f"{self.uri}/payload/{shard:016x}.ids")

    def _index_file(self, part: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(f"{self.uri}/index/{part:08x}.mph")


def write_token_store(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    folder: str,
    shard_tokens: int = SHARD_TOKENS,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize ``docs``, append ``end_id`` to each document, and write them to ``folder``, which must be new or empty.

    Every row is stored untruncated, including duplicates; a null or empty text is stored as just ``end_id``. Null ids
    sort last, and rows with the same id are ordered by text hash. Other columns are ignored, and empty input produces a
    store with no keys. The folder must be on a file system that both Spark and PyArrow can access from every executor.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    path = SharedPath(spark, folder)
    if path.count("*"):
        raise FileExistsError(f"{folder} is not empty")
    for name in ("payload", "index"):
        (path / name).make_folder()
    max_token_id = max(
        end_id, *text_encoder(tokenizer_json).tokenizer.get_vocab().values()
    )
    part_count = max(
        math.ceil(docs.count() / keys_per_part), spark.sparkContext.defaultParallelism
    )
    store = TokenStore(path.uri(), 2 if max_token_id < 2**16 else 4, part_count)

    ship_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_payload(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_broadcast.value)
        encoded = (
            (batch["doc_id"], encoder.encode(texts, end_id))
            for batch, texts in iter_text_slices(batches)
        )
        return store._write_shards(
            TaskContext.get().partitionId(), encoded, shard_tokens
        )

    def write_index(part: pa.Table, entries: pa.Table) -> pa.Table:
        store._write_index_part(part["id"][0].as_py(), entries)
        return part

    locations = _range_partition_by_id(docs).mapInArrow(
        write_payload, "doc_id long, shard long, offset long, n_tokens long"
    )
    entries = materialize_sized(
        _with_start_and_occurrence(materialize_sized(locations))
    )
    entries.select("doc_id", "occurrence").write.parquet(f"{path}/keys")
    # Cogroup with the full range of index partitions so that empty ones also get a file.
    by_part = (
        spark.range(part_count)
        .groupBy("id")
        .cogroup(store._hashed(entries).groupBy("part"))
    )
    by_part.applyInArrow(write_index, "id long").write.save(
        format="noop", mode="append"
    )
    (path / "store.json").write_text(
        json.dumps({"id_bytes": store.id_bytes, "parts": part_count})
    )
    return store


def read_store_keys(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/keys")


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by id. The source partition id breaks ties, so duplicate rows can also be split up."""
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash"]
    return (
        docs.withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text().alias("text"))
    )


def _with_start_and_occurrence(locations: DataFrame) -> DataFrame:
    """Add the global token offset ``start`` and ``occurrence``. The unpartitioned window sees only one row per shard."""
    shard_offsets = (
        locations.groupBy("shard")
        .agg(F.expr("sum(n_tokens) AS tokens"))
        .select(
            "shard",
            (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias(
                "before"
            ),
        )
    )
    numbered = sequence_rows(locations, ["doc_id"], ["shard", "offset"]).join(
        shard_offsets, "shard"
    )
    return numbered.selectExpr(
        "doc_id",
        "CAST(position AS long) AS occurrence",
        "shard",
        "offset",
        "before + offset AS start",
        "n_tokens",
    )


def _key_hashes(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["key_hash"].to_numpy().view(np.uint64), rows[
        "fingerprint"
    ].to_numpy().view(np.uint64)


def _split_batches_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch into runs of rows with the same value of ``column``, which must be non-negative."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch[column].to_numpy(), prepend=-1)).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def _read_records(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the records at ``indices`` from the array starting at byte ``base_offset``, using a single range read."""
    min_index = indices.min()
    max_index = indices.max()
    buffer = file.read_at(
        (max_index - min_index + 1) * dtype.itemsize,
        base_offset + min_index * dtype.itemsize,
    )
    return np.frombuffer(buffer, dtype)[indices - min_index]


@contextmanager
def _open_atomic_file(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. All task attempts write the same bytes, so any one may commit."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(temp_path, compression=None) as file:
        yield file
    try:
        files.move(temp_path, path)
    except OSError:
        if not files.get_file_info(path).is_file:
            raise
        files.delete_file(temp_path)
