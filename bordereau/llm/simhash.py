"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bordereau.llm.batches import apply_text_udf
from bordereau.llm.components import find_connected_components
from bordereau.llm.corpus import (
    GROUP_SALT_BUCKETS,
    select_id_and_text,
    alias_passthrough_columns,
    add_group_aggregates,
)
from bordereau.llm.hamming import find_hamming_pairs
from bordereau.llm.ragged import RaggedArray, lengths_to_offsets
from bordereau.llm.words import non_whitespace_mask, find_spans
from bordereau.operators.key_filter import KeyFilter
from bordereau.sources.scratch import materialize_sized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates. Words are split on
    ASCII whitespace, lowercased (A-Z only) and joined with single spaces to form shingles. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        text,
        lambda texts: pa.array(_majority_bits(_hash_shingles(texts, shingle_words))),
        "long",
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``distance``. Clustering depends only on the text,
    so duplicate rows share a cluster and a duplicate id does not merge clusters. ``component_id`` is null only if every
    id in the cluster is null. Null and empty texts have fingerprint 0 and are clustered like any other. Other columns
    are ignored, and empty input returns no rows.
    """
    fingerprints = select_id_and_text(docs).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _with_cluster_minimum(fingerprints, "doc_id", distance).selectExpr(
        "doc_id", "fingerprint", "least AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one row per cluster, even among exact duplicates, preserving all columns regardless of their names.

    Keeps the row with the smallest id, nulls last, breaking ties by the smallest digest. Selection uses only ids and
    digests; text is shuffled only for ids that have a row to drop.
    """
    rows = alias_passthrough_columns(docs)
    digest_expr = "unhex(sha2(concat_ws(':', doc_id, '', text), 256)) AS row"
    fingerprints = rows.select(
        F.expr(f"struct(doc_id IS NULL AS no_id, doc_id, {digest_expr}) AS name"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    clusters = _with_cluster_minimum(fingerprints, "name", distance)
    keep_flags = materialize_sized(
        clusters.groupBy(
            "name.doc_id", "name.row", F.expr("name = least AS stays")
        ).count()
    )
    duplicate_filter = KeyFilter(
        keep_flags.where("NOT stays OR count > 1").select("doc_id")
    )
    candidates = duplicate_filter.candidates(rows).selectExpr("*", digest_expr)
    deduplicated = candidates.join(
        duplicate_filter.candidates(keep_flags.where("stays")), "row", "left_semi"
    ).dropDuplicates(["row"])
    return (
        duplicate_filter.ruled_out(rows)
        .union(deduplicated.select(*rows.columns))
        .toDF(*docs.columns)
    )


def _with_cluster_minimum(
    fingerprints: DataFrame, column: str, distance: int
) -> DataFrame:
    """Add ``least``, the minimum of ``column`` in each row's cluster. Only distinct fingerprints are searched.

    Nothing is broadcast, because every table here grows with the corpus and is many times larger in memory than on disk.
    """
    salt = F.pmod(F.xxhash64(column, F.spark_partition_id()), GROUP_SALT_BUCKETS)
    fingerprints = materialize_sized(fingerprints.withColumn("part", salt))
    distinct = materialize_sized(
        fingerprints.groupBy("fingerprint").agg(
            F.min(column).alias("own_least"), F.expr("collect_set(part) AS parts")
        )
    )
    roots = find_connected_components(
        find_hamming_pairs(distinct.select("fingerprint"), distance)
    ).toDF("fingerprint", "root")
    joined = distinct.join(roots.hint("merge"), "fingerprint", "left")
    with_roots = joined.withColumn("root", F.coalesce("root", "fingerprint"))
    clusters = add_group_aggregates(
        with_roots, ["root"], least=F.min("own_least")
    ).hint("merge")
    return fingerprints.join(
        clusters.selectExpr("fingerprint", "explode(parts) AS part", "least"),
        ["fingerprint", "part"],
    )


def _hash_shingles(texts: RaggedArray, shingle_words: int) -> RaggedArray:
    word_mask = non_whitespace_mask(texts.values)
    spans = find_spans(texts, word_mask)
    word_lengths = RaggedArray(spans.ends - spans.starts, spans.offsets)
    normalized = (
        np.insert(texts.values[word_mask], np.cumsum(word_lengths.values), ord(" "))
        .tobytes()
        .lower()
    )
    word_starts = lengths_to_offsets(word_lengths.values + 1)

    shingle_widths = np.minimum(word_lengths.lengths, shingle_words)
    shingle_counts = np.where(
        shingle_widths > 0, word_lengths.lengths - shingle_widths + 1, 0
    )
    starts = RaggedArray.cut(word_starts, word_lengths.offsets[:-1], shingle_counts)
    ends = RaggedArray.cut(
        word_starts - 1, word_lengths.offsets[:-1] + shingle_widths, shingle_counts
    )
    shingles = map(
        normalized.__getitem__, map(slice, starts.values.data, ends.values.data)
    )
    return starts.holding(
        np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    )


def _majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Compute the bitwise majority of each row's hashes. Each sum counts two bits at once, 32 positions apart."""
    fingerprints = np.zeros(len(hashes), np.uint64)
    for bit in range(32):
        counts = hashes.holding(hashes.values >> bit & (1 << 32 | 1)).sums(np.uint64)
        for shift in (0, 32):
            fingerprints |= (
                2 * (counts >> shift & 2**32 - 1) > hashes.lengths
            ).astype(np.uint64) << bit + shift
    return fingerprints.view(np.int64)
