"""Pack tokenized documents into training sequences by first-fit decreasing, in independent random groups.

Apply ``chunk_documents``, ``pack_chunks`` and ``assemble_sequences`` in that order. Token ids are stored in binary as
little-endian unsigned 32-bit integers, which a training data loader can use without parsing.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.llm.batches import map_text_batches, release_memory, ship_package
from bordereau.llm.corpus import select_id_and_text
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.tokens import text_encoder
from bordereau.operators.skew import find_hot_keys

SEQUENCE_TOKENS = 2048
GROUP_DOCUMENTS = 4096

_CHUNKS_PER_BATCH = 256


class TournamentTree:
    """Tracks remaining bin capacity for first-fit packing. Each internal node holds the maximum of its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << max(num_bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def fit_first(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity. Return the bin index and the item's offset in it."""
        remaining, node = self.room, 1
        if remaining[node] < size:
            raise ValueError(f"no sequence has room for {size} tokens")
        while node < self.leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self.leaves, self.capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def chunk_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` and ``group``. Groups are assigned by hashing
    ``seed`` and the document, and average ``group_documents`` documents. Every row is a separate document, including
    duplicates and rows with a null id. Null or empty text yields only ``end_id``, other columns are ignored, and an
    empty table yields no chunks.
    """
    docs = select_id_and_text(docs)
    num_groups = max(1, math.ceil(docs.count() / group_documents))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    # Identical rows would all hash to one group, so salt hot keys with the input partition id.
    hot_keys = find_hot_keys(docs, ["doc_id"])
    salt = [F.when(hot_keys.matches(), F.spark_partition_id())] if hot_keys else []
    with_group = docs.withColumn(
        "group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text", *salt), num_groups)
    )

    def chunk_batch(batch: pa.RecordBatch, texts: RaggedArray) -> pa.Table:
        ids = text_encoder(tokenizer_broadcast.value).encode(texts, end_id)
        chunk_counts = -(-ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
        starts = (
            RaggedArray.of_lengths(doc_indices, chunk_counts).positions() * capacity
        )
        lengths = np.minimum(ids.lengths[doc_indices] - starts, capacity)
        return pa.table(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": ids.lengths[doc_indices],
                "ids": RaggedArray.of_lengths(ids.values, lengths).to_bytes(),
                "group": batch["group"].take(doc_indices),
            }
        )

    return map_text_batches(
        with_group,
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary, group long",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. Sequence ids are unique but not consecutive.

    Within a ``group``, chunks are packed by descending ``length``. The other columns are passed through and used as
    tie-breakers, so the result does not depend on how the input is partitioned.
    """
    ship_package(chunks.sparkSession)
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in chunks.columns if name != "length"),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        # Tokenization is done, so evict the cached tokenizer to free worker memory for the token ids.
        text_encoder.cache_clear()
        release_memory()
        order = pc.sort_indices(group, sort_keys).to_numpy()
        bins = TournamentTree(len(group), capacity)
        placements = np.empty((len(group), 2), np.int64)
        placements[order] = [
            bins.fit_first(length)
            for length in group["length"].to_numpy()[order].tolist()
        ]
        bin_indices, offsets = placements.T
        sequence_ids = group["group"][0].as_py() << 32 | bin_indices
        packed = group.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))
        return pa.Table.from_batches(packed.to_batches(_CHUNKS_PER_BATCH))

    output_schema = chunks.selectExpr(
        "*", "0L AS sequence_id", "0L AS offset"
    ).schema.toNullable()
    return chunks.groupBy("group").applyInArrow(pack_group, output_schema)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, chunk metadata (``pieces``), ``tokens`` count and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.expr(
            "array_sort(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces"
        ),
        F.expr("sum(length) AS tokens"),
    )
    concatenated_ids = F.expr(
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    )
    padded_bytes = F.expr(
        f"CAST(4 * IF(bit_count(tokens) = 1, tokens, {capacity}) AS int)"
    )
    return sequences.select(
        "sequence_id",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        "tokens",
        F.rpad(
            concatenated_ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )
