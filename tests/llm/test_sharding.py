import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bordereau.llm.balanced_tree import BalancedTree
from bordereau.llm.queries import balanced_shards
from bordereau.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    balanced_shard_bytes,
    write_shards,
)
from tests.llm.support import make_documents_df, make_edge_case_documents, read_rows
from tests.support import assert_same_rows


def assign_reference_shards(
    sizes: list[int], capacity: int, num_shards: int = 0
) -> list[int]:
    """Return the best-fit shard for each size, largest size first, using a linear scan over all shards."""
    free_bytes = [capacity] * num_shards
    assignments = []
    for size in sorted(sizes, reverse=True):
        if not num_shards and all(free < size for free in free_bytes):
            free_bytes.append(max(capacity, size))
        candidates = [
            (free, shard) for shard, free in enumerate(free_bytes) if free >= size
        ]
        assignments.append(
            min(candidates)[1] if candidates else free_bytes.index(max(free_bytes))
        )
        free_bytes[assignments[-1]] -= size
    return assignments


def verify_and_get_shard_sizes(rows) -> list[int]:
    """Verify that shard and slot numbers are contiguous, then return the size of each shard in bytes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size for row in rows_by_shard[shard]) for shard in sorted(rows_by_shard)
    ]


def test_tree_stays_balanced_and_pops_smallest_item_at_or_above_bound():
    rng, tree, items = random.Random(0), BalancedTree(), []
    for item in [*range(0, 2000, 2), *rng.sample(range(1, 2000, 2), 1000)]:
        tree.add(item)
        items.append(item)
    for lower_bound in (rng.randint(0, 2100) for _ in range(2500)):
        assert tree.height <= 1.45 * len(items).bit_length()
        expected = min((item for item in items if item >= lower_bound), default=None)
        assert tree.pop_at_least(lower_bound) == expected
        items = [item for item in items if item != expected]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_per_group_assignment(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 10 + 6 * seed) for _ in range(15 * seed)]
    histogram = sorted(Counter(sizes).items(), reverse=True)
    for limits in ((100,), (balanced_shard_bytes(histogram, 7), 7)):
        plan = best_fit_decreasing(histogram, *limits)
        assert [
            run.shard for run in plan for _ in range(run.first, run.last + 1)
        ] == assign_reference_shards(sizes, *limits)
    assert len({run.shard for run in plan}) == min(len(sizes), 7)


@pytest.mark.parametrize("count", [25, 100, 241])
def test_equal_sizes_balance_all_shards_to_within_one_group(spark, corpus, count):
    shard_sizes = verify_and_get_shard_sizes(
        balanced_shards(
            spark, corpus([(n, f"{n:08d}") for n in range(count)])
        ).collect()
    )
    assert len(shard_sizes) == 24 and max(shard_sizes) - min(shard_sizes) == 16


def test_sample_data_fills_24_balanced_shards_with_duplicates_colocated(spark, sample):
    texts = dict(read_rows(sample, "documents", "doc_id", "text"))
    rows = balanced_shards(spark, sample).collect()
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for n, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = verify_and_get_shard_sizes(rows)
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.01 * min(shard_sizes)


def test_oversized_group_gets_own_shard_and_equal_sized_groups_are_spread_evenly(
    strained_spark,
):
    documents = [(7, "hot text")] * 300 + [(n, f"{n:08d}") for n in range(600)]
    rows = assign_shards(
        make_documents_df(strained_spark, documents), shards=5
    ).collect()
    assert verify_and_get_shard_sizes(rows) == [300 * 16] + [150 * 16] * 4


def test_writes_edge_case_rows_to_fixed_capacity_shards(spark, target):
    assigned_df = assign_shards(
        make_documents_df(spark, make_edge_case_documents()),
        capacity=3000,
        text=F.col("text"),
    )
    rows = assigned_df.collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in rows], make_edge_case_documents()
    )
    oversized_bytes, *shard_sizes = verify_and_get_shard_sizes(rows)
    assert (
        oversized_bytes == max(row.size for row in rows)
        and max(shard_sizes) <= 3000
        and len(shard_sizes) <= sum(shard_sizes) // 3000 + 2
    )
    write_shards(assigned_df, target)
    shard_files = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in Path(target).glob("shard=*")
    ]
    written_slots = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in shard_files
    ]
    assert len(written_slots) == 1 + len(shard_sizes) and all(
        slots == list(range(len(slots))) for slots in written_slots
    )


@pytest.mark.parametrize("options", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_positive_limit(spark, options):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), **options)
