"""64-bit hashes of the character n-grams of lowercase words, with each word padded by a space on both sides."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.llm.batches import map_text_batches
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.words import extract_letter_words

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_UINT64_MASK = 2**64 - 1


def _extend_hash(hashes, code_points):
    """Extend an n-gram hash by one character. Accepts both integers and uint64 arrays."""
    mixed = (hashes ^ code_points) * _HASH_MULTIPLIER & _UINT64_MASK
    return mixed ^ mixed >> 32


def gram_hash(gram: str) -> int:
    value = 0
    for character in gram:
        value = _extend_hash(value, ord(character))
    return value


def hash_ngrams(words: RaggedArray, orders: Sequence[int]) -> RaggedArray:
    """For each word, given as code points, return the ``gram_hash`` of every n-gram whose length is in ``orders``."""
    pad_positions = np.repeat(words.offsets, 2)[1:-1]
    padded = RaggedArray.of_lengths(
        np.insert(words.values, pad_positions, ord(" ")).astype(np.uint64),
        words.lengths + 2,
    )
    hashes_by_order = [np.zeros_like(padded.values)]
    for _ in range(max(orders)):
        hashes_by_order.append(
            _extend_hash(np.roll(hashes_by_order[-1], 1), padded.values)
        )
    within_word = padded.positions()[:, None] >= np.array(orders) - 1
    counts = sum((padded.lengths - max(order - 1, 0)).clip(0) for order in orders)
    return RaggedArray.of_lengths(
        np.stack([hashes_by_order[order] for order in orders], axis=1)[within_word],
        counts,
    )


def count_ngrams(df: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count the occurrences (``uses``) of each ``gram`` in ``text``, grouped by the integer ``label``."""

    def count_batch_ngrams(batch: pa.RecordBatch, texts: RaggedArray) -> pa.Table:
        words, word_ids = extract_letter_words(texts)
        tokens = pa.table(
            {
                "label": np.repeat(batch["label"].to_numpy(), word_ids.lengths),
                "word": word_ids.values,
            }
        )
        word_counts = tokens.group_by(["label", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        ngrams = hash_ngrams(words.take(word_counts["word"].to_numpy()), orders)
        ngram_counts = pa.table(
            {
                "label": np.repeat(word_counts["label"].to_numpy(), ngrams.lengths),
                "gram": ngrams.values.view(np.int64),
                "uses": np.repeat(word_counts["count_all"].to_numpy(), ngrams.lengths),
            }
        )
        totals = ngram_counts.group_by(["label", "gram"], use_threads=False).aggregate(
            [("uses", "sum")]
        )
        return totals.rename_columns({"uses_sum": "uses"})

    counts = map_text_batches(
        df.select(F.col("label").cast("int"), "text"),
        count_batch_ngrams,
        "label int, gram long, uses long",
    )
    return counts.groupBy("label", "gram").agg(F.sum("uses").alias("uses"))
