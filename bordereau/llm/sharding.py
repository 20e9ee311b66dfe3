"""Best-fit decreasing bin packing of indivisible document groups into fixed-capacity shards.

Groups of equal size are interchangeable, so planning on a histogram of sizes gives exactly the same packing as placing
the groups one by one. ``d`` distinct sizes sum to at least ``d * d / 2`` bytes, which bounds the histogram length by
the square root of twice the corpus size. Spark then assigns each group to a shard by its row number among the groups
of the same size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.llm.balanced_tree import BalancedTree
from bordereau.llm.corpus import GROUP_SALT_BUCKETS
from bordereau.operators.ordering import sequence_rows
from bordereau.operators.skew import salted_join
from bordereau.sources.scratch import materialize_sized

ROW_OVERHEAD_BYTES = 8

Histogram = Sequence[tuple[int, int]]


class Run(NamedTuple):
    """Assignment to ``shard`` of the groups of ``group_size`` bytes numbered ``first`` through ``last``."""

    group_size: int
    first: int
    last: int
    shard: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, shards: int | None = None
) -> list[Run]:
    """Build a packing plan from ``(size, count)`` pairs sorted by descending size.

    The best-fit shard remains the best fit for the next group of the same size, so it takes as many as fit in one step.
    A group that fits in no shard opens a new one. If ``shards`` is set, all shards are open from the start and such a
    group goes to the one with the most free space.
    """
    shards_by_free_bytes = BalancedTree()
    shard_count = shards or 0
    plan = []
    for shard in range(shard_count):
        shards_by_free_bytes.add((capacity, shard))
    for size, count in histogram:
        assigned_count = 0
        while assigned_count < count:
            required_bytes = (
                min(size, shards_by_free_bytes.greatest()[0]) if shards else size
            )
            free_bytes, shard = shards_by_free_bytes.pop_at_least(
                (required_bytes, 0)
            ) or (capacity, shard_count)
            shard_count = max(shard_count, shard + 1)
            run_length = min(max(free_bytes // size, 1), count - assigned_count)
            plan.append(
                Run(size, assigned_count + 1, assigned_count + run_length, shard)
            )
            shards_by_free_bytes.add((free_bytes - run_length * size, shard))
            assigned_count += run_length
    return plan


def balanced_shard_bytes(histogram: Histogram, shards: int) -> int:
    """Return the target bytes per shard after giving each oversized group a dedicated shard."""
    remaining_bytes = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in histogram:
        if size * remaining_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size * count
        remaining_shards = remaining_shards - count
    return remaining_bytes // remaining_shards


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str = "text",
    **extra_columns: Column,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, consecutive from 0 in ``doc_id`` order, nulls last.

    Pass either ``capacity`` in bytes to keep the shard count low, or ``shards`` for a fixed number of balanced shards,
    none of which is empty if there are enough groups. A row's ``size`` is its text length in bytes (0 for null) plus 8.
    Rows with the same ``group`` value, including null, share a shard. Duplicate rows all count, and a group that
    exceeds the capacity gets a dedicated shard. Best-fit ties go to the lowest shard number.

    Returns ``doc_id``, ``size``, ``shard``, ``slot`` and the ``extra_columns`` expressions. Empty input returns no
    rows. Other columns are ignored, regardless of their names.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )
    # A hash collision is harmless: it only puts two groups in the same shard.
    rows = materialize_sized(
        docs.select(
            F.col("doc_id").cast("long"),
            size.alias("size"),
            F.xxhash64(group).alias("_group"),
            F.pmod(
                F.xxhash64("doc_id", F.spark_partition_id()), GROUP_SALT_BUCKETS
            ).alias("_part"),
            *(value.alias(name) for name, value in extra_columns.items()),
        )
    )
    groups = materialize_sized(
        rows.groupBy("_group").agg(
            F.expr("sum(size) AS group_size"), F.expr("collect_set(_part) AS parts")
        )
    )
    size_counts = (
        groups.groupBy("group_size")
        .count()
        .toArrow()
        .sort_by([("group_size", "descending")])
    )
    histogram = list(
        zip(size_counts["group_size"].to_pylist(), size_counts["count"].to_pylist())
    )
    plan = best_fit_decreasing(
        histogram, capacity or balanced_shard_bytes(histogram, shards), shards
    )

    shard_lookup = _apply_shard_plan(groups, plan).selectExpr(
        "_group", "explode(parts) AS _part", "CAST(shard AS int) AS shard"
    )
    assigned = materialize_sized(rows.join(shard_lookup, ["_group", "_part"]))
    numbered = sequence_rows(
        assigned, ["shard"], [F.col("doc_id").asc_nulls_last(), "_group"]
    )
    return numbered.select(
        "doc_id", "size", "shard", F.expr("position - 1L AS slot"), *extra_columns
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output, including extra columns, as Parquet partitioned by shard and sorted by slot."""
    ordered = materialize_sized(assigned).orderBy("shard", "slot")
    ordered.write.parquet(folder, partitionBy="shard")


def _apply_shard_plan(groups: DataFrame, plan: list[Run]) -> DataFrame:
    """Add each group's ``shard``. Row numbers are only needed for sizes that the plan splits across shards."""
    columns = dict(
        zip(Run._fields, np.array(plan, np.int64).reshape(-1, len(Run._fields)).T)
    )
    is_split = np.isin(
        columns["group_size"], columns["group_size"][columns["first"] > 1]
    )
    runs = materialize_sized(
        groups.sparkSession.createDataFrame(pa.table({**columns, "divided": is_split}))
    )

    unsplit_groups = salted_join(groups, runs.where("NOT divided"), ["group_size"])
    split_groups = groups.join(
        runs.where("divided AND first = 1"), "group_size", "left_semi"
    )
    # Bin the range join so that groups of a size spanning many shards are not compared with every run of that size.
    numbered = sequence_rows(split_groups, ["group_size"], ["_group"]).withColumn(
        "stretch", F.expr("position DIV 256")
    )
    binned_runs = runs.where("divided").withColumn(
        "stretch", F.expr("explode(sequence(first DIV 256, last DIV 256))")
    )
    matched = numbered.join(binned_runs, ["group_size", "stretch"]).where(
        "position BETWEEN first AND last"
    )
    return unsplit_groups.unionByName(matched.select(*unsplit_groups.columns))
