"""Join and union helpers for DataFrames with shared column names."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.functions.text import quoted


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality. Join keys appear once in the output."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would need the keys of both sides")
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def distinct_keys_with_flag(
    df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Return the distinct keys with ``flag_col`` set to true. Left-join the result to flag matches without fan-out."""
    return df.select(*keys).distinct().withColumn(flag_col, F.lit(True))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_keys(
    sources: Mapping[str, DataFrame], keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the distinct keys across all sources, with any ``aggregates`` and a presence flag named for each source."""
    tagged = union_by_name(
        *(
            df.withColumn("_source", F.lit(index))
            for index, df in enumerate(sources.values())
        )
    )
    flags = {
        name: F.bool_or(F.col("_source") == index) for index, name in enumerate(sources)
    }
    return tagged.groupBy(*keys).agg(
        *(column.alias(name) for name, column in (aggregates | flags).items())
    )
