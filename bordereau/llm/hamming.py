"""Find all pairs of 64-bit fingerprints within a Hamming distance, using multi-index hashing.

Two fingerprints that differ in at most ``r`` bits differ in at most ``r // 2`` bits in one of their two halves. Each
half therefore keys a hash table, a fingerprint probes each table with the small Hamming ball around its own half, and
the candidates are verified on all 64 bits.

Oversized buckets are neither truncated nor compared pairwise. Their entries agree on the bits indexed so far, so the
method is applied recursively to the remaining bits with each probe's remaining distance budget. After three levels a
key has 56 bits, so no bucket can hold more than 256 fingerprints.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.operators.skew import salted_join
from bordereau.sources.scratch import materialize_sized

MAX_BUCKET_ENTRIES = 256

_SEGMENT_BITS = (32, 16, 8)


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_entries: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Return each pair (``fingerprint``, ``other``) of distinct ``fingerprints`` within ``max_distance`` at least once.

    A bucket is identified by a ``mask`` of indexed bits and their value, ``key``. Unindexed bits start at ``rest``.
    """
    entries = fingerprints.selectExpr("fingerprint AS other", "0L AS mask", "0 AS rest")
    probes = fingerprints.selectExpr(
        "fingerprint", "0L AS flips", "0L AS mask", "0 AS rest"
    )
    join_keys, pair_dfs = ["mask", "key"], []
    for width in _SEGMENT_BITS:
        entries = _explode_by_segment(entries, width).selectExpr(
            "other", "mask", "rest", "other & mask AS key"
        )
        probes = _expand_hamming_ball(
            _explode_by_segment(probes, width), width, max_distance
        )
        oversized = (
            _find_oversized_buckets(entries, max_bucket_entries)
            if width != _SEGMENT_BITS[-1]
            else None
        )
        leaf_entries = (
            entries
            if oversized is None
            else salted_join(entries, oversized, join_keys, "left_anti")
        )
        # Force a sort-merge join: Spark's size estimate ignores explode, so it would broadcast dozens of probes per
        # fingerprint.
        indexed = leaf_entries.select("other", *join_keys).hint("merge")
        candidates = salted_join(
            probes.select("fingerprint", *join_keys), indexed, join_keys
        )
        verified = candidates.where(
            f"bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance}"
        )
        pair_dfs.append(verified.select("fingerprint", "other"))
        if oversized is None:
            break
        entries = materialize_sized(
            salted_join(entries, oversized, join_keys, "left_semi")
        )
        probes = materialize_sized(
            salted_join(probes, oversized, join_keys, "left_semi")
        )
    return reduce(DataFrame.union, pair_dfs)


def _explode_by_segment(df: DataFrame, width: int) -> DataFrame:
    """Emit each row once per half of its unindexed bits. That half starts at ``shift`` and is added to the mask."""
    exploded = df.withColumn("shift", F.expr(f"explode(array(rest, rest + {width}))"))
    mask = F.expr(f"mask | shiftleft({2**width - 1}L, shift)")
    return exploded.withColumns(
        {"mask": mask, "rest": F.expr(f"IF(shift = rest, rest + {width}, rest)")}
    )


def _expand_hamming_ball(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe with every set of bit flips in the new segment that uses at most half its remaining budget."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(max_distance // 2 + 1)
        for bits in combinations(range(width), n)
    ]
    return (
        probes.withColumn(
            "step",
            F.expr(
                f"explode(array({', '.join(f'{flip_mask}L' for flip_mask in flip_masks)}))"
            ),
        )
        .withColumn("step", F.expr("shiftleft(step, shift)"))
        .where(f"bit_count(flips) + 2 * bit_count(step) <= {max_distance}")
        # To avoid finding a pair from both sides, apply the first flip only if it decreases the fingerprint.
        .where("flips != 0 OR fingerprint ^ step <= fingerprint")
        .selectExpr("fingerprint", "flips | step AS flips", "mask", "rest")
        .withColumn("key", F.expr("(fingerprint ^ flips) & mask"))
    )


def _find_oversized_buckets(entries: DataFrame, max_entries: int) -> DataFrame | None:
    oversized = materialize_sized(
        entries.groupBy("mask", "key")
        .count()
        .where(F.col("count") > max_entries)
        .drop("count")
    )
    return None if oversized.isEmpty() else oversized
