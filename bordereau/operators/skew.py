"""Mitigate data skew, so that a hot key such as a fleet, account or placeholder number does not overload one task.

Aggregations need no special handling, as Spark partially aggregates before the shuffle. Adaptive query execution
also splits skewed join partitions, but not when one side comes directly from an aggregation, and never for a
window. Those cases use this module to detect hot keys first, and fall back to the plain operation if there are none.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from bordereau.functions.text import quoted
from bordereau.operators.joins import join_null_safe, union_by_name

logger = logging.getLogger(__name__)

HOT_KEY_ROWS_SETTING = "spark.bordereau.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# A key outside the top MAX_HOT_KEYS has too small a share of the rows to cause a straggler task.
MAX_HOT_KEYS = 4096
MAX_SLICES = 8192
_SAMPLED_ROWS_AT_LIMIT = 100
_SLICES_AT_LIMIT = 4
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task. Falsy if there are none.

    They only affect how rows are distributed: a missed key or a hash collision never changes the result.
    """

    fingerprint: str = ""
    hashes: tuple[int, ...] = ()
    slices_of_heaviest: int = 1
    slices_of_all: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        return (
            f"{self.fingerprint} IN ({', '.join(f'{value}L' for value in self.hashes)})"
            if self
            else "false"
        )

    def matches(self) -> Column:
        return F.expr(self.condition)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Sample the key columns to estimate which keys have more than ``spark.bordereau.hotKeyRows`` rows.

    This triggers a Spark job, unless ``row_count`` is given and is small enough to rule out hot keys.
    """
    threshold = _get_hot_key_threshold(rows)
    if row_count is not None and row_count <= threshold:
        return HotKeys()
    sample_fraction = min(threshold, _SAMPLED_ROWS_AT_LIMIT) / threshold
    grouped_sample = (
        rows.select(*map(quoted, keys))
        .sample(sample_fraction, seed=0)
        .groupBy(*map(quoted, keys))
    )
    return find_hot_keys_by_size(
        grouped_sample.agg(F.expr("count(*) AS _sampled")),
        keys,
        f"_sampled / {sample_fraction}D",
    )


def find_hot_keys_by_size(
    key_counts_df: DataFrame, keys: Sequence[str], size_expr: str
) -> HotKeys:
    """Find hot keys in a DataFrame with one row per key, where the SQL ``size_expr`` gives each key's row count."""
    threshold = _get_hot_key_threshold(key_counts_df)
    # Cast so that a key hashes to the same value in a table that stores it as a different type.
    cast_exprs = [
        f"try_cast({quoted(key)} AS {key_counts_df.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    hash_expr = f"xxhash64({', '.join(cast_exprs)})"
    sizes_df = key_counts_df.selectExpr(hash_expr, f"{size_expr} AS size")
    top_keys = (
        sizes_df.where(f"size > {threshold}").orderBy(F.desc("size")).take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return HotKeys()
    logger.info("spreading %d hot values of %s", len(top_keys), ", ".join(keys))
    slice_counts = [
        math.ceil(_SLICES_AT_LIMIT * size / threshold) for _, size in top_keys
    ]
    hashes = tuple(key_hash for key_hash, _ in top_keys)
    return HotKeys(
        hash_expr,
        hashes,
        min(max(slice_counts), MAX_SLICES),
        min(sum(slice_counts), MAX_SLICES),
    )


def salted_join(
    rows: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` and replicating their parent rows.

    The salt hashes the columns of ``rows``, so select only the required ones first. Pass ``hot`` to reuse hot keys
    already detected on ``keys`` or a subset of them.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated parents")
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if hot:
        rows, parent_df = _salt_hot_keys(
            rows, parent_df, hot, hot.slices_of_heaviest, "_salt"
        )
        keys = [*keys, "_salt"]
    joined_df = (
        join_null_safe(rows, parent_df, keys, how)
        if null_safe
        else rows.join(parent_df, list(keys), how)
    )
    return joined_df.drop("_salt") if hot else joined_df


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, detecting hot keys by output row count and salting them on both sides."""
    combined_df = union_by_name(
        left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")
    ).dropna(subset=keys)
    pair_counts_df = combined_df.groupBy(*keys).agg(
        F.expr("double(count(_left)) * count(_right) AS pairs")
    )
    hot = find_hot_keys_by_size(pair_counts_df, keys, "pairs")
    if not hot:
        return left.join(right, list(keys))
    salts_per_side = math.ceil(math.sqrt(hot.slices_of_heaviest))
    left, right = _salt_hot_keys(left, right, hot, salts_per_side, "_row")
    right, left = _salt_hot_keys(right, left, hot, salts_per_side, "_column")
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")


def _salt_hot_keys(
    rows: DataFrame, other_df: DataFrame, hot: HotKeys, num_salts: int, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows``, and replicate the hot-key rows of ``other_df`` once per salt value."""
    # The salt must be deterministic across task retries, which rules out random numbers and row counters. Column
    # values spread the rows of one input partition, and the partition ID spreads exact duplicates.
    hash_columns = [
        quoted(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, _NESTED_TYPES)
    ]
    salt = F.when(
        hot.matches(), F.pmod(F.hash(F.spark_partition_id(), *hash_columns), num_salts)
    ).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(hot.matches(), num_salts - 1).otherwise(0))
    return rows.withColumn(salt_col, salt), other_df.withColumn(
        salt_col, F.explode(all_salts)
    )


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
