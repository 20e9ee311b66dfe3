"""Exact substring deduplication: remove passages that occur earlier in the corpus, using difference-cover anchors.

A difference cover is a set of remainders modulo a period such that, for any two positions, some shift of less than one
period moves both into the set. Anchors are the word n-grams that start at covered positions and are ``period - 1``
words shorter than a window, so two equal windows always share an anchor at the same offset, regardless of alignment.
Fewer than a third of all positions are hashed and shuffled. Only duplicate anchors are extended, left and right, to
the windows that contain them.

Extensions are matched by 128-bit digest rather than pairwise, which keeps the work linear even for a passage shared by
a million documents. Duplicates are combined map-side: each input batch resolves its own duplicates, and each task
caches what its earlier batches emitted, so a passage present in every document shuffles only a few rows per task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bordereau.llm.batches import map_text_batches
from bordereau.llm.corpus import alias_passthrough_columns
from bordereau.llm.ragged import RaggedArray, lengths_to_offsets
from bordereau.llm.words import non_whitespace_mask, find_spans, split_on_whitespace
from bordereau.sources.scratch import materialize_and_release

WINDOW_WORDS = 20

_DOCUMENT_KEY = ["place", "twin"]
_NULL_ID_SORT_KEY = 2**63 - 1
_REPORT_SCHEMA = "place long, twin long, position int, settled long"
_KEY_CACHE_SIZE = 2**19


@dataclass(frozen=True)
class DifferenceCover:
    period: int
    remainders: tuple[int, ...]

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a, b in product(self.remainders, repeat=2)})
            < self.period
        ):
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), np.mod(self.remainders, self.period))[
            positions % self.period
        ]


DEFAULT_COVER = DifferenceCover(13, (0, 1, 3, 9))


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, cover: DifferenceCover = DEFAULT_COVER
) -> DataFrame:
    """Remove every word that is part of a sequence of ``window`` words that also occurs earlier in ``docs``.

    Words are split on ASCII whitespace. Earlier means a smaller ``doc_id``, or an earlier start in the same document.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and all get the same result. Nothing is removed from texts that are null, empty or shorter than a
    window.

    Returns for each row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (``start``, ``end``), the
    remaining ``text``, and an ``other`` struct with all other columns. Whitespace outside the removed ranges is
    preserved. Empty input returns no rows.
    """
    if window < cover.period:
        raise ValueError("the window must span at least one period of the cover")
    anchor_length = window - cover.period + 1
    rows = _with_document_key(alias_passthrough_columns(docs))
    texts = rows.select(*_DOCUMENT_KEY, "text")
    anchor_masks = _aggregate_position_masks(
        _find_duplicate_anchors(texts, anchor_length, cover)
    )
    window_masks = _aggregate_position_masks(
        _find_duplicate_windows(
            texts.join(anchor_masks, _DOCUMENT_KEY), anchor_length, window
        )
    )

    def deduplicate_batch(batch: pa.RecordBatch, text_bytes: RaggedArray) -> pa.Table:
        passthrough_columns = {name: batch[name] for name in ("doc_id", "other")}
        return pa.table(
            passthrough_columns
            | _remove_marked_windows(text_bytes, batch["marks"], window)
        )

    return map_text_batches(
        rows.join(window_masks, _DOCUMENT_KEY, "left").select(
            "doc_id", "other", "text", "marks"
        ),
        deduplicate_batch,
        f"{rows.select('doc_id', 'other').schema.toNullable().toDDL()}, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text string",
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, cover: DifferenceCover = DEFAULT_COVER
) -> DataFrame:
    """Return all rows and columns of ``docs`` with repeated passages removed from ``text``. Null texts stay null."""
    cleaned = remove_repeated_passages(docs, window, cover).selectExpr(
        "doc_id", "text", "other.*"
    )
    cleaned = cleaned.withColumn("text", F.expr("IF(had_text, text, NULL)"))
    return cleaned.select(*alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Add the composite document key: ``place`` (the sortable id) and ``twin`` (a text hash as a tiebreaker).

    If ids are unique, ``twin`` is a constant 0, which adds virtually no shuffle cost.
    """
    rows = docs.select(
        "doc_id",
        "text",
        F.struct(
            F.expr("text IS NOT NULL AS had_text"), *docs.drop("doc_id", "text").columns
        ).alias("other"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY)).alias(
            "place"
        ),
    )
    has_unique_ids = rows.groupBy("place").count().where("count > 1").isEmpty()
    return rows.withColumn(
        "twin", F.lit(0).cast("long") if has_unique_ids else F.xxhash64("text")
    )


class _EmittedRowCache:
    """Per-task cache of keys emitted to the shuffle, storing ``width`` integers per key in two fixed-size tables.

    A new key evicts the entry in its slot, which at worst causes the evicted key to be emitted again. On a hit, a key
    is promoted to the second table, where the many keys that occur only once cannot evict it. Spark gives every task
    attempt its own empty copy.
    """

    def __init__(self, width: int, slots: int = _KEY_CACHE_SIZE):
        self._width, self._slots = width, slots

    @cached_property
    def _tables(self) -> np.ndarray:
        tables = np.zeros((2, self._slots, 1 + self._width), np.int64)
        # An empty slot holds a key that maps to a different slot, so it never produces a false hit.
        tables[:, 0, 0] = 1
        return tables

    def note(self, keys: np.ndarray, *values: np.ndarray) -> None:
        self._tables[0, keys % self._slots] = np.stack((keys, *values), axis=1)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a cache-hit mask for ``keys``, followed by the cached values, which are valid only for hits."""
        (recent, recurring), slots = self._tables, keys % self._slots
        hit_slots = slots[recent[slots, 0] == keys]
        recurring[hit_slots] = recent[hit_slots]
        cached_keys, *values = recurring[slots].T
        return cached_keys == keys, *values


def _find_duplicate_anchors(
    texts: DataFrame, anchor_length: int, cover: DifferenceCover
) -> DataFrame:
    """Flag the positions of anchors that occur more than once. A hash collision only causes an unnecessary extension."""
    cache = _EmittedRowCache(1)

    def emit_anchors(batch: pa.RecordBatch, text_bytes: RaggedArray) -> pa.Table:
        words, hash_ngrams = _tokenize_and_hash(text_bytes)
        starts = np.flatnonzero(
            cover.holds(words.positions()) & _ngram_start_mask(words, anchor_length)
        )
        hashes = hash_ngrams(starts, anchor_length, 0)
        keys, first_indices, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        is_cached, emit_counts = cache.recall(keys)
        emit_counts = np.where(is_cached, emit_counts, 0)
        # Two rows per key are enough to flag each other, and the matching rows of all other tasks, as duplicates.
        should_emit = emit_counts < 2
        cache.note(keys[should_emit], emit_counts[should_emit] + 1)
        return _build_shuffle_rows(
            batch,
            words,
            starts[first_indices[should_emit]],
            {"key": keys[should_emit]},
            starts[((counts > 1) | ~should_emit)[inverse]],
        )

    occurrences = map_text_batches(texts, emit_anchors, f"key long, {_REPORT_SCHEMA}")
    window_spec = Window.partitionBy("key")
    return occurrences.withColumn("found", F.count("*").over(window_spec) > 1)


def _find_duplicate_windows(
    texts_with_anchors: DataFrame, anchor_length: int, window: int
) -> DataFrame:
    """Flag the start positions of windows that contain a duplicate anchor and also occur earlier in the corpus."""
    cache = _EmittedRowCache(2)

    def emit_windows(batch: pa.RecordBatch, text_bytes: RaggedArray) -> pa.Table:
        words, hash_ngrams = _tokenize_and_hash(text_bytes)
        anchors = _decode_position_masks(words, batch["marks"])
        candidate_mask = _interval_mask(
            len(words.values), (anchors - (window - anchor_length)).clip(0), anchors + 1
        )
        starts_by_doc = words.holding(np.arange(len(candidate_mask))).where(
            candidate_mask & _ngram_start_mask(words, window)
        )
        doc_keys = np.stack([batch[name].to_numpy() for name in _DOCUMENT_KEY], axis=1)
        starts = starts_by_doc.take(
            np.unique(doc_keys, axis=0, return_index=True)[1]
        ).values
        key = hash_ngrams(starts, window, 0)
        checksum = hash_ngrams(starts, window, 1)
        # The sort is stable and ``starts`` is in corpus order, so the earliest occurrence of each digest comes first.
        order = np.lexsort((checksum, key))
        starts = starts[order]
        key = key[order]
        checksum = checksum[order]
        is_first = (
            (key != np.roll(key, 1))
            | (checksum != np.roll(checksum, 1))
            | (np.arange(len(starts)) == 0)
        )
        doc_ids = doc_keys[words.owners()[starts], 0]
        is_cached, cached_checksum, cached_doc_ids = cache.recall(key)
        is_first &= ~(
            is_cached & (cached_checksum == checksum) & (cached_doc_ids < doc_ids)
        )
        cache.note(key[is_first], checksum[is_first], doc_ids[is_first])
        return _build_shuffle_rows(
            batch,
            words,
            starts[is_first],
            {"key": key[is_first], "check": checksum[is_first]},
            starts[~is_first],
        )

    occurrences = map_text_batches(
        texts_with_anchors, emit_windows, f"key long, check long, {_REPORT_SCHEMA}"
    )
    window_spec = Window.partitionBy("key", "check").orderBy(*_DOCUMENT_KEY, "position")
    return occurrences.withColumn("found", F.rank().over(window_spec) > 1)


def _build_shuffle_rows(
    batch: pa.RecordBatch,
    words: RaggedArray,
    candidate_starts: np.ndarray,
    keys: dict[str, np.ndarray],
    duplicate_starts: np.ndarray,
) -> pa.Table:
    """Build a batch's shuffle rows: one per candidate, and one per 64-position block containing known duplicates.

    Known duplicates are stored in the ``settled`` bitmask. They need no matching, so their rows get synthetic keys that
    distribute them evenly across partitions.
    """
    row_indices = words.owners()
    positions = words.positions()
    bit_offsets = positions[duplicate_starts] % 64
    block_starts, block_indices = np.unique(
        duplicate_starts - bit_offsets, return_inverse=True
    )
    duplicate_masks = np.zeros(len(candidate_starts) + len(block_starts), np.int64)
    np.bitwise_or.at(
        duplicate_masks, len(candidate_starts) + block_indices, 1 << bit_offsets
    )

    starts = np.concatenate((candidate_starts, block_starts))
    doc_keys = {
        name: batch[name].to_numpy()[row_indices[starts]] for name in _DOCUMENT_KEY
    }
    synthetic_keys = (doc_keys["place"] << 32 ^ doc_keys["twin"] ^ positions[starts])[
        len(candidate_starts) :
    ]
    shuffle_keys = {
        name: np.concatenate((values, synthetic_keys)) for name, values in keys.items()
    }
    return pa.table(
        shuffle_keys
        | doc_keys
        | {"position": positions[starts].astype(np.int32), "settled": duplicate_masks}
    )


def _aggregate_position_masks(occurrences: DataFrame) -> DataFrame:
    """Aggregate each document's ``found`` and ``settled`` positions into ``marks``, one bitmask per 64-word block."""
    mask_expr = "IF(settled != 0, settled, shiftleft(1L, position % 64))"
    return materialize_and_release(
        occurrences.where("found OR settled != 0")
        .groupBy(*_DOCUMENT_KEY, F.expr("position DIV 64 AS block"))
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.expr("collect_list(struct(block, bits)) AS marks"))
    )


def _decode_position_masks(words: RaggedArray, position_masks: pa.Array) -> np.ndarray:
    """Decode per-document bitmasks into word positions relative to the start of the batch."""
    blocks, masks = (column.to_numpy() for column in position_masks.flatten().flatten())
    block_starts = (
        np.repeat(
            words.offsets[:-1], position_masks.value_lengths().fill_null(0).to_numpy()
        )
        + 64 * blocks
    )
    set_bits = np.flatnonzero(
        np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little")
    )
    return block_starts[set_bits // 64] + set_bits % 64


def _tokenize_and_hash(
    text_bytes: RaggedArray,
) -> tuple[RaggedArray, Callable[[np.ndarray, int, int], np.ndarray]]:
    """Return the words of each text and a function that computes either 64-bit half of their n-gram digests."""
    (vocabulary, words), _ = split_on_whitespace(text_bytes)
    digests = np.frombuffer(
        b"".join(map(xxh3_128_digest, vocabulary.to_byte_strings())), np.int64
    ).reshape(-1, 2)

    def hash_ngrams(starts: np.ndarray, length: int, digest_half: int) -> np.ndarray:
        word_hashes = digests[:, digest_half][words.values]
        hashes = np.zeros(len(starts), np.int64)
        for offset in range(length):
            weight = (
                np.frombuffer(xxh3_128_digest(str(offset)), np.int64)[digest_half] | 1
            )
            hashes += word_hashes[offset:][starts] * weight
        return hashes

    return words, hash_ngrams


def _ngram_start_mask(words: RaggedArray, length: int) -> np.ndarray:
    return words.positions() + length <= np.repeat(words.lengths, words.lengths)


def _interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_marked_windows(
    text_bytes: RaggedArray, position_masks: pa.Array, window: int
) -> dict[str, Sequence]:
    """Remove the marked windows, including the trailing whitespace of each removed run of words."""
    spans = find_spans(text_bytes, non_whitespace_mask(text_bytes.values))
    words = RaggedArray(spans.starts, spans.offsets)
    starts = _decode_position_masks(words, position_masks)
    removed_mask = _interval_mask(len(words.values), starts, starts + window)
    runs = find_spans(words, removed_mask)
    row_indices = RaggedArray(runs.starts, runs.offsets).owners()

    byte_starts = spans.starts[runs.starts]
    byte_ends = np.minimum(
        np.append(spans.starts, len(text_bytes.values))[runs.ends],
        text_bytes.offsets[row_indices + 1],
    )
    offset_shifts = lengths_to_offsets(byte_ends - byte_starts)[runs.offsets]
    cleaned = RaggedArray(
        text_bytes.values[
            ~_interval_mask(len(text_bytes.values), byte_starts, byte_ends)
        ],
        text_bytes.offsets - offset_shifts,
    )
    doc_offsets = words.offsets[row_indices]
    ranges = pc.make_struct(
        runs.starts - doc_offsets, runs.ends - doc_offsets, field_names=["start", "end"]
    )
    return {
        "n_words": words.lengths,
        "n_removed": words.holding(removed_mask).sums(),
        "removed": pa.ListArray.from_arrays(runs.offsets.astype(np.int32), ranges),
        "text": cleaned.to_bytes().cast(pa.string()),
    }
