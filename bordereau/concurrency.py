"""Helpers that improve cluster utilization for small inputs and small Spark actions."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from bordereau.sources.paths import SharedPath, get_input_files

Result = TypeVar("Result")
MAX_CONCURRENT_ACTIONS = 8
ROW_GROUP_BYTES = 128 * 1024 * 1024


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run actions in a thread pool and return their results in order. Errors are raised after all actions finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if its input files are too few and too small to use all cores.

    Use this before work that costs more than the shuffle. JSON compresses so well that a single row group, which
    Spark cannot split, can take minutes to parse.
    """
    spark = rows.sparkSession
    files = get_input_files(rows)
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return rows
    estimated_row_groups = len(files) * math.ceil(
        SharedPath(spark, unquote(files[0])).size() / ROW_GROUP_BYTES
    )
    return rows.repartition(num_cores) if estimated_row_groups < num_cores else rows
