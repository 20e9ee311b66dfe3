"""Sampling and top-k selection on tables of any size, for building a vocabulary or a training sample.

A plain ``orderBy(...).limit(n)`` sends ``n`` rows from every partition to a single task. These functions filter on a
precomputed threshold first, so only slightly more than ``n`` rows are sent in total.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.sources.scratch import materialize_and_release


def hash_sample(
    df: DataFrame, hash_col: Column, size: int, row_count: int | None = None
) -> DataFrame:
    """Return the ``size`` rows with the smallest 64-bit hash, or all rows if there are fewer."""
    row_count = df.count() if row_count is None else row_count
    # Oversample by seven standard deviations so that enough rows pass the filter.
    oversample_size = size + 7 * math.isqrt(size) + 40
    if oversample_size < row_count:
        df = df.where(hash_col < 2**64 * oversample_size // row_count - 2**63)
    return df.orderBy(hash_col).limit(size)


def top_k_by_frequency(counts: DataFrame, key: str, size: int) -> DataFrame:
    """Return the top ``size`` rows by ``uses``, breaking ties by the smallest hash of ``key``."""
    counts = materialize_and_release(counts)
    remaining = size
    for frequency, tie_count in (
        counts.groupBy("uses").count().orderBy(F.desc("uses")).take(size + 1)
    ):
        if tie_count > remaining:
            sampled_ties = hash_sample(
                counts.where(F.col("uses") == frequency),
                F.xxhash64(key),
                remaining,
                tie_count,
            )
            return counts.where(F.col("uses") > frequency).union(sampled_ties)
        remaining -= tie_count
    return counts
