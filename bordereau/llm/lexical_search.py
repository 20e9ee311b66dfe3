"""Rank a whole corpus for each query item with integer BM25, using reverse search.

The items are indexed instead of the documents. Their inverted index is broadcast, and each document's term counts are
streamed through it once, updating a top-k heap per item. Only the heaps are shuffled. Items are processed in
size-bounded blocks, so any number of items is supported; each block costs one pass over the texts.
"""

import heapq
import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bordereau.llm.batches import map_text_batches, slice_bounds, sanitize_text
from bordereau.llm.corpus import select_id_and_text
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.words import split_runs
from bordereau.operators.joins import union_by_name
from bordereau.sources.scratch import materialize_sized, staged

DEFAULT_TOP_K = 10
# BM25's k1 in tenths and b in hundredths.
K1_TENTHS = 8
B_PERCENT = 90
INDEX_BYTES = 32 * 1024**2

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = np.uint8(
    [
        bytes([byte]).lower()[0] if byte > 127 or chr(byte).isalnum() else 0
        for byte in range(256)
    ]
)

_POSTING_BYTES = 16
_ITEM_BUCKETS = 2**16
# Number of postings and score accumulators that a task processes at once.
_TILE_CELLS = 2**19
_HEAPS_PER_MERGE = 1024


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of items. Row ``terms[term]`` of ``postings`` is the posting list, as indices into ``item_ids``."""

    item_ids: pa.Array
    terms: dict[bytes, int]
    postings: RaggedArray

    @classmethod
    def of_postings(cls, pairs: pa.Table) -> "ItemIndex":
        items, terms = (
            pairs[name].combine_chunks().dictionary_encode("encode")
            for name in ("item_id", "term")
        )
        term_ids = terms.indices.to_numpy()
        postings = RaggedArray.of_lengths(
            items.indices.to_numpy()[np.argsort(term_ids)], np.bincount(term_ids)
        )
        vocabulary = RaggedArray.of_bytes(terms.dictionary).to_byte_strings()
        return cls(
            items.dictionary,
            {term: term_id for term_id, term in enumerate(vocabulary)},
            postings,
        )

    def term_counts(self, texts: RaggedArray) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's ``length`` in terms, the indexed ``terms`` it contains, and their ``counts``."""
        lowercased = _TERM_BYTES[texts.values]
        (words, word_ids), _ = split_runs(texts.holding(lowercased), lowercased > 0)
        term_ids = np.array(
            [self.terms.get(word, -1) for word in words.to_byte_strings()], np.int64
        )[word_ids.values]
        indexed = word_ids.holding(term_ids).where(term_ids >= 0)
        pairs, counts = np.unique(
            indexed.owners() * len(self.terms) + indexed.values, return_counts=True
        )
        text_indices, terms = np.divmod(pairs, len(self.terms))
        rows = RaggedArray(
            terms.astype(np.int32),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )
        return {
            "length": word_ids.lengths,
            "terms": rows.to_lists(),
            "counts": rows.holding(np.int32(counts)).to_lists(),
        }


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics and parameters, including the IDF weight of each indexed term."""

    documents: int
    total_length: int
    weights: np.ndarray
    k1_tenths: int
    b_percent: int

    def gains(
        self, lengths: np.ndarray, terms: RaggedArray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 contribution of each term of each document to any item that contains the term."""
        # Use Python integers because this product can overflow 64 bits.
        relative_lengths = [
            self.b_percent * length * self.documents // self.total_length
            for length in lengths.tolist()
        ]
        length_norms = self.k1_tenths * (
            100 - self.b_percent + np.repeat(np.int64(relative_lengths), terms.lengths)
        )
        return self.weights[terms.values] * (
            10**9 * counts // (1000 * counts + length_norms)
        )


class TopKHeaps:
    """Min-heaps of each item's best ``top`` documents so far. A full heap's lowest score is the item's threshold."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.floors = np.ones(items, np.int64)
        self.heaps: list[list[tuple[int, float]]] = [[] for _ in range(items)]

    def offer(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        """Update the heaps from a document-by-item ``scores`` matrix. Rows must be in ascending order of id."""
        rows, items = np.nonzero(scores >= self.floors)
        order = np.lexsort((-scores[rows, items], items))
        rows, items = rows[order], items[order]
        in_top_k = np.arange(len(items)) - np.searchsorted(items, items) < self.top
        rows, items = rows[in_top_k], items[in_top_k]
        for row, item, score in zip(
            rows.tolist(), items.tolist(), scores[rows, items].tolist()
        ):
            heap = self.heaps[item]
            entry = (score, -math.inf if doc_ids[row] is None else -doc_ids[row])
            (heapq.heappush if len(heap) < self.top else heapq.heappushpop)(heap, entry)
            if len(heap) == self.top:
                self.floors[item] = heap[0][0]

    def to_batch(self, item_ids: pa.Array) -> pa.RecordBatch:
        entries = [entry for heap in self.heaps for entry in heap]
        return pa.record_batch(
            {
                "item_id": item_ids.take(
                    np.repeat(np.arange(len(self.heaps)), list(map(len, self.heaps)))
                ),
                "doc_id": pa.array(
                    [None if neg_id == -math.inf else -neg_id for _, neg_id in entries],
                    pa.int64(),
                ),
                "score": pa.array([score for score, _ in entries], pa.int64()),
            }
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = DEFAULT_TOP_K,
    k1_tenths: int = K1_TENTHS,
    b_percent: int = B_PERCENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return each item's ``top`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Given ``N`` documents that have terms, ``L`` total terms, document length ``n`` and document frequency ``df``, the
    IDF weight is ``w = floor(1000 ln((2N + 2) / (2df + 1)))`` and the length norm is ``m = 100 - b + b n N div L``.
    The score sums ``w * (10^9 tf div (1000 tf + k1 m))`` over the item's distinct terms. Only A to Z are lowercased.

    ``items`` has ``item_id`` and ``text``; rows with the same id, including null, form one item. Texts are never
    truncated, and null or empty texts have no terms. Duplicate documents are counted and ranked separately. Ties are
    broken by ascending ``doc_id``, nulls last. Other columns are ignored. If either input is empty, so is the result.
    """
    if top < 1:
        raise ValueError("at least one document per item must be asked for")
    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = F.array_distinct(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0))
    postings = items.select(
        F.col("item_id").cast("long"), F.explode(terms).alias("term")
    ).distinct()
    results = [
        _best(
            docs.sparkSession.range(0).selectExpr(
                "id AS item_id", "id AS doc_id", "id AS score"
            ),
            top,
        )
    ]
    with staged(
        postings.withColumn("bucket", F.pmod(F.xxhash64("item_id"), _ITEM_BUCKETS))
    ) as postings:
        size = F.expr(f"sum(octet_length(term) + {_POSTING_BYTES}) AS size")
        buckets = postings.groupBy("bucket").agg(size).toArrow().sort_by("bucket")
        for start, stop in slice_bounds(buckets["size"].to_numpy(), index_bytes):
            first, last = (buckets["bucket"][i].as_py() for i in (start, stop - 1))
            local_index = ItemIndex.of_postings(
                postings.where(F.col("bucket").between(first, last)).toArrow()
            )
            index = docs.sparkSession.sparkContext.broadcast(local_index)
            with staged(_count_terms(docs, index)) as counts:
                stats = CorpusStatistics(
                    *_compute_corpus_statistics(counts, len(local_index.terms)),
                    k1_tenths,
                    b_percent,
                )
                results.append(
                    materialize_sized(
                        _merge_top_k(
                            _top_k_per_partition(counts, index, stats, top), top
                        )
                    )
                )
            index.destroy()
    return union_by_name(*results).select("item_id", "rank", "doc_id", "score")


def _count_terms(docs: DataFrame, index: Broadcast) -> DataFrame:
    """Count the indexed terms of each document. This single pass feeds both the corpus statistics and the scoring."""

    def count_batch_terms(batch: pa.RecordBatch, texts: RaggedArray) -> pa.Table:
        return pa.table({"doc_id": batch["doc_id"], **index.value.term_counts(texts)})

    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    return map_text_batches(select_id_and_text(docs), count_batch_terms, schema).where(
        "length > 0"
    )


def _compute_corpus_statistics(
    counts: DataFrame, terms: int
) -> tuple[int, int, np.ndarray]:
    num_docs, total_length = counts.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    doc_freqs = (
        counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf_weights = np.zeros(terms, np.int64)
    idf_weights[doc_freqs["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    return num_docs, total_length, idf_weights


def _top_k_per_partition(
    counts: DataFrame, index: Broadcast, stats: CorpusStatistics, top: int
) -> DataFrame:
    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = index.value.postings
        num_items = len(index.value.item_ids)
        heaps = TopKHeaps(num_items, top)
        list_lengths = postings.lengths
        for batch in batches:
            batch = batch.sort_by("doc_id")
            terms = _as_ragged(batch["terms"])
            for start, stop in slice_bounds(
                terms.holding(list_lengths[terms.values]).sums() + num_items,
                _TILE_CELLS,
            ):
                tile = batch[start:stop]
                heaps.offer(
                    tile["doc_id"].to_pylist(),
                    _score_documents(tile, postings, num_items, stats),
                )
        yield heaps.to_batch(index.value.item_ids)

    return counts.mapInArrow(score_partition, "item_id long, doc_id long, score long")


def _score_documents(
    tile: pa.RecordBatch, postings: RaggedArray, items: int, stats: CorpusStatistics
) -> np.ndarray:
    """Compute the document-by-item score matrix by traversing the posting lists of each document's terms."""
    terms = _as_ragged(tile["terms"])
    term_scores = stats.gains(
        tile["length"].to_numpy(), terms, np.int64(_as_ragged(tile["counts"]).values)
    )
    matches = postings.take(terms.values)
    scores = np.zeros(len(tile) * items, np.int64)
    repeats = matches.lengths
    np.add.at(
        scores,
        np.repeat(terms.owners() * items, repeats) + matches.values,
        np.repeat(term_scores, repeats),
    )
    return scores.reshape(len(tile), items)


def _as_ragged(lists: pa.Array) -> RaggedArray:
    return RaggedArray.of_lengths(
        lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    )


def _merge_top_k(partial_hits: DataFrame, top: int) -> DataFrame:
    """Merge the per-partition results in two stages, so no task receives an item's heaps from all of a large job."""
    grouped = partial_hits.withColumn(
        "group", F.expr(f"spark_partition_id() DIV {_HEAPS_PER_MERGE}")
    )
    return _best(_best(grouped, top, "group").drop("group"), top)


def _best(hits: DataFrame, top: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("item_id", *partition_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= top
    )
