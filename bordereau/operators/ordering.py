"""Skew-tolerant ordering within a key: latest record, row numbers, lead/lag values, as-of joins and medians."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bordereau.functions.text import quoted
from bordereau.operators.joins import join_null_safe, union_by_name
from bordereau.operators.skew import HotKeys, find_hot_keys
from bordereau.sources.scratch import materialize

Order = Sequence[Column | str]


class MergeableAggregate(NamedTuple):
    """An aggregate over a SQL expression whose partial results can be merged with the same function."""

    function: Literal["sum", "min", "max"]
    value: str


ROW_COUNT = MergeableAggregate("sum", "1")


class _WindowColumns(NamedTuple):
    ahead: Sequence[str]
    behind: Sequence[str]
    overall: Mapping[str, MergeableAggregate]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return the latest record per key by ``order_by`` (nulls sort lowest), plus any ``aggregates`` over the key's rows.

    This is an aggregation, so each task shuffles only one row per key regardless of how many it reads.
    """
    payload = F.expr(
        f"struct({', '.join(quoted(name) for name in df.columns if name not in keys)})"
    )
    latest = F.max_by(payload, F.struct(*order_by)).alias("_best")
    key_columns = [quoted(key) for key in keys]
    return (
        df.groupBy(*key_columns)
        .agg(latest, *(value.alias(name) for name, value in aggregates.items()))
        .selectExpr(*key_columns, "_best.*", *map(quoted, aggregates))
    )


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    ahead: Sequence[str] = (),
    behind: Sequence[str] = (),
    overall: Mapping[str, MergeableAggregate] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, plus optional lead, lag and aggregate columns.

    Each column in ``ahead`` adds ``next_<column>``, the next non-null value; each column in ``behind`` adds
    ``previous_<column>``, the previous non-null value. ``overall`` maps output names to aggregates over the whole key.

    Equivalent to a window partitioned by ``keys``, except that hot keys are sorted across multiple tasks. Pass
    ``hot`` to reuse hot keys already detected on ``keys`` or a subset of them.
    """
    window_columns = _WindowColumns(ahead, behind, overall or {})
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return _sequence_with_window(df, keys, order_by, window_columns)
    non_skewed_df = _sequence_with_window(
        df.where(~hot.matches()), keys, order_by, window_columns
    )
    return non_skewed_df.unionByName(
        _sequence_with_slices(
            df.where(hot.matches()), keys, order_by, window_columns, hot.slices_of_all
        )
    )


def join_as_of(
    df: DataFrame,
    time_col: str,
    states_df: DataFrame,
    valid_from_col: str,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Left join each row to the latest state for its key with ``valid_from_col`` at or before the row's ``time_col``.

    Both inputs are unioned and sorted per key, which avoids comparing each row with every state of its key.
    Null keys and timestamps never match.
    """
    state_struct = F.struct(*states_df.drop(*keys).columns).alias("_own")
    combined_df = union_by_name(
        df.selectExpr("*", f"{time_col} AS _time", "true AS _asks"),
        states_df.dropna(subset=[*keys, valid_from_col]).select(
            *keys, F.col(valid_from_col).alias("_time"), state_struct
        ),
    )
    order_by = ["_time", "_asks", *(f"_own.{name}" for name in tie_breakers)]
    return (
        sequence_rows(combined_df, keys, order_by, behind=["_own"])
        .where("_asks")
        .select(*df.columns, "previous__own.*")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values per key, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all of a key's values in one task's memory; this ranks them instead.
    """
    return (
        sequence_rows(
            df.select(*keys, value_col).where(F.isnotnull(value_col)),
            keys,
            [value_col],
            overall={"size": ROW_COUNT},
        )
        .where("position IN ((size + 1) DIV 2, size DIV 2 + 1)")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def _sequence_with_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, window_columns: _WindowColumns
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {"position": F.row_number().over(window)}
        | {
            f"next_{name}": F.expr(f"lead({name}) IGNORE NULLS").over(window)
            for name in window_columns.ahead
        }
        | {
            f"previous_{name}": F.expr(f"lag({name}) IGNORE NULLS").over(window)
            for name in window_columns.behind
        }
        | {
            name: F.expr(f"{function}({value})").over(unbounded_window)
            for name, (function, value) in window_columns.overall.items()
        }
    )


def _sequence_with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    window_columns: _WindowColumns,
    num_slices: int,
) -> DataFrame:
    """Range-partition each key into slices, window each separately, and combine them using one summary row per slice."""
    # Break ties on the source partition ID so that exact duplicates are also spread across slices.
    sliced_df = (
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(num_slices, *keys, *order_by, "_slice")
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(num_slices, "_slice")
    )
    slice_keys = [*keys, "_slice"]
    # Range boundaries are sampled, so materialize to ensure both uses below see the same ones.
    windowed_df = materialize(
        _sequence_with_window(sliced_df, slice_keys, order_by, window_columns)
    )
    # Safe to broadcast: only a slice's first and last key can span other slices, so there are at most two rows per slice.
    boundaries_df = F.broadcast(
        _compute_slice_boundaries(windowed_df, keys, window_columns).select(
            *slice_keys, F.struct("*").alias("_link")
        )
    )
    adjusted_columns = (
        {"position": F.expr("position + coalesce(_link._offset, 0)")}
        | {
            f"next_{name}": F.coalesce(f"next_{name}", f"_link.next_{name}")
            for name in window_columns.ahead
        }
        | {
            f"previous_{name}": F.coalesce(
                f"previous_{name}", f"_link.previous_last_{name}"
            )
            for name in window_columns.behind
        }
        | {name: F.coalesce(f"_link.{name}", name) for name in window_columns.overall}
    )
    return (
        join_null_safe(windowed_df, boundaries_df, slice_keys, "left")
        .withColumns(adjusted_columns)
        .drop("_slice", "_link")
    )


def _compute_slice_boundaries(
    windowed_df: DataFrame, keys: Sequence[str], window_columns: _WindowColumns
) -> DataFrame:
    """Return each slice's row offset and cross-slice lead, lag and aggregate values, for keys that span several slices."""
    summaries_df = windowed_df.groupBy(*keys, "_slice").agg(
        F.expr("count(*) AS _size"),
        *(
            F.expr(f"min_by({name}, nvl2({name}, position, NULL)) AS {name}")
            for name in window_columns.ahead
        ),
        *(
            F.expr(f"max_by({name}, nvl2({name}, position, NULL)) AS last_{name}")
            for name in window_columns.behind
        ),
        *(F.any_value(name).alias(name) for name in window_columns.overall),
    )
    cross_slice_columns = _WindowColumns(
        window_columns.ahead,
        [f"last_{name}" for name in window_columns.behind],
        {
            name: MergeableAggregate(function, name)
            for name, (function, _) in window_columns.overall.items()
        }
        | {"_slices": ROW_COUNT},
    )
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    return (
        _sequence_with_window(summaries_df, keys, ["_slice"], cross_slice_columns)
        .withColumn("_offset", running_count - F.col("_size"))
        .where("_slices > 1")
    )
