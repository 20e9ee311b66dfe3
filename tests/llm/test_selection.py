import pytest
from pyspark.sql import functions as F

from bordereau.llm.selection import hash_sample, top_k_by_frequency
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 100, 700, 5000])
def test_hash_sample_and_top_k_match_full_sort(spark, size):
    counts_df = spark.range(1, 3000, numPartitions=3).selectExpr(
        "id", "1 + 500 DIV id AS uses"
    )
    id_hash = F.xxhash64("id")
    assert hash_sample(counts_df, id_hash, size).collect() == counts_df.orderBy(
        id_hash
    ).take(size)
    assert collect_sorted_rows(top_k_by_frequency(counts_df, "id", size)) == sorted(
        counts_df.orderBy(F.desc("uses"), id_hash).take(size)
    )
