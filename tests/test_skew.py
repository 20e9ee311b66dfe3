"""Tests that skew-aware operators distribute hot keys across tasks without changing results."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from bordereau.operators.ancestry import find_roots
from bordereau.operators.joins import join_null_safe
from bordereau.operators.ordering import (
    ROW_COUNT,
    MergeableAggregate,
    exact_median,
    join_as_of,
    get_latest_records,
    sequence_rows,
)
from bordereau.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    salted_join,
    salted_many_to_many_join,
)
from bordereau.sources.scratch import materialize
from tests.support import collect_sorted_rows

ROWS = 3000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def skewed(session):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    return session.range(ROWS, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE int(id % 50) + 1 END AS key",
        "id",
        "if(id % 400 < 3, id, NULL) AS rare",
    )


def test_find_hot_keys_returns_only_frequent_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.where(hot_keys.matches()).select("key").distinct()
    ) == [(None,), (0,)]
    assert not find_hot_keys(skewed, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, skewed, how):
    right_df = session.sql(
        "VALUES (0L, 'a'), (0L, 'b'), (3L, 'c'), (NULL, 'd') AS parents(key, name)"
    )
    assert collect_sorted_rows(
        salted_join(skewed, right_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(right_df, "key", how))
    null_safe_df = salted_join(skewed, right_df, ["key"], how, null_safe=True)
    assert collect_sorted_rows(null_safe_df) == collect_sorted_rows(
        join_null_safe(skewed, right_df, ["key"], how)
    )


@pytest.mark.parametrize(
    "shape", ["copies in many partitions", "different rows in one partition"]
)
def test_salted_join_splits_hot_key_across_partitions(session, skewed, shape):
    left_df = skewed.select("key") if shape.startswith("copies") else skewed.coalesce(1)
    right_df = materialize(session.range(0, 5000, 1000, 2).selectExpr("int(id) AS key"))
    joined_df = salted_join(left_df, right_df, ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS / 3
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="repeated parents"):
        salted_join(skewed, skewed, ["key"], "full")


def test_sequence_rows_computes_row_number_lead_and_lag_across_partitions(skewed):
    rows_by_key = {}
    for key, row_id, rare in sorted(skewed.collect(), key=lambda row: -row.id):
        rows_by_key.setdefault(key, []).append((row_id, rare))
    expected = [
        (
            row_id,
            index + 1,
            next((rare for _, rare in group[index + 1 :] if rare is not None), None),
            next(
                (rare for _, rare in reversed(group[:index]) if rare is not None), None
            ),
        )
        for group in rows_by_key.values()
        for index, (row_id, _) in enumerate(group)
    ]
    sequenced_df = sequence_rows(
        skewed, ["key"], [F.desc("id")], ahead=["rare"], behind=["rare"]
    )
    assert collect_sorted_rows(
        sequenced_df, "id", "position", "next_rare", "previous_rare"
    ) == sorted(expected)


def test_sequence_rows_assigns_unique_positions_to_ties(skewed):
    tied_df = skewed.where("key = 0").selectExpr("key", "id", "key + 1 AS tied")
    sequenced_df = sequence_rows(
        tied_df,
        ["key"],
        ["tied"],
        overall={"size": ROW_COUNT, "top": MergeableAggregate("max", "id")},
    )
    assert collect_sorted_rows(sequenced_df, "position", "size", "top") == [
        (n + 1, ROWS // 3, ROWS - 3) for n in range(ROWS // 3)
    ]


def test_exact_median(skewed):
    values_df = skewed.selectExpr(
        "key", "if(id % 7 = 0, NULL, id * id % 1001) AS value"
    )
    values_by_key = {}
    for key, value in values_df.dropna(subset="value").collect():
        values_by_key.setdefault(key, []).append(value)
    medians = dict(exact_median(values_df, ["key"], "value").collect())
    assert medians == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }


def test_get_latest_records_ranks_nulls_lowest_and_keeps_whole_row(spark):
    df = spark.sql(
        "VALUES (1, NULL, 'z', 'x'), (1, 0, 'a', NULL), (NULL, NULL, 'b', 'y') AS t(key, n, ref, value)"
    )
    assert collect_sorted_rows(
        get_latest_records(df, ["key"], ["n", "ref"], size=F.count("*"))
    ) == [
        (None, None, "b", "y", 1),
        (1, 0, "a", None, 2),
    ]


def test_find_roots_handles_long_chains_wide_trees_and_cycles(session):
    rng = Random(3)
    parents = {node: node - 1 for node in range(70)}
    parents |= {node: 69 for node in range(100, 400)}
    parents |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 503, 505: None}
    parents |= {node: rng.randrange(600, 720) for node in range(600, 700)}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(
        session.createDataFrame(list(parents.items()), "node int, parent int").coalesce(
            2
        )
    )
    assert collect_sorted_rows(roots_df, "node", "root.node", "depth") == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


@pytest.mark.parametrize(("fees", "links"), [(100, 100), (2, 5000), (5000, 2)])
def test_many_to_many_join_splits_high_fanout_key_even_if_one_side_is_small(
    session, fees, links
):
    left_df = materialize(
        session.range(fees + 1).selectExpr("sign(id) AS key", "id AS fee")
    )
    right_df = materialize(
        session.range(links + 1).selectExpr("sign(id) AS key", "id AS link")
    )
    joined_df = materialize(salted_many_to_many_join(left_df, right_df, ["key"]))
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == fees * links + 1
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_as_of_join_finds_latest_state_with_hot_keys(skewed):
    states_df = skewed.where("id % 7 = 0").selectExpr(
        "key", "id DIV 100 * 100 + 50 AS since", "id AS state"
    )
    state_rows = collect_sorted_rows(states_df.dropna())
    expected = [
        (
            as_of,
            max(
                (
                    state
                    for state_key, since, state in state_rows
                    if state_key == key and since <= as_of
                ),
                default=None,
            ),
        )
        for as_of, key in collect_sorted_rows(skewed, "id", "key")
    ]
    assert (
        collect_sorted_rows(
            join_as_of(skewed, "id", states_df, "since", ["key"], ["state"]),
            "id",
            "state",
        )
        == expected
    )
