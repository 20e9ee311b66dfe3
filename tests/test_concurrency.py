import pytest

from bordereau import concurrency
from bordereau.concurrency import run_concurrently, ensure_min_parallelism


def test_repartitions_only_input_too_small_to_split(spark, target, monkeypatch):
    spark.range(100, numPartitions=1).write.parquet(target)
    single_file_df = spark.read.parquet(target)
    assert (
        ensure_min_parallelism(single_file_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(concurrency, "ROW_GROUP_BYTES", 1)
    assert ensure_min_parallelism(single_file_df) is single_file_df


def test_exception_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
