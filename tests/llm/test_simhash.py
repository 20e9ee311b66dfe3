import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bordereau.llm.components import find_connected_components
from bordereau.llm.corpus import add_group_aggregates
from bordereau.llm.hamming import find_hamming_pairs
from bordereau.llm.queries import simhash_classes
from bordereau.llm.simhash import drop_near_duplicates
from bordereau.operators.skew import HOT_KEY_ROWS_SETTING
from bordereau.session import clone_session
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def compute_reference_roots(edges) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def compute_reference_clusters(documents) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(text) for _, text in documents]
    roots = compute_reference_roots(find_close_pairs(fingerprints, 3))
    rows = [
        (doc_id, fingerprint, roots.get(fingerprint, fingerprint))
        for (doc_id, _), fingerprint in zip(documents, fingerprints)
    ]
    min_id_by_root = {
        root: doc_id
        for doc_id, _, root in sorted(
            (r for r in rows if r[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, f"{fingerprint:016x}", min_id_by_root.get(root))
        for doc_id, fingerprint, root in rows
    ]


def test_sample_data_and_edge_case_rows_match_brute_force(spark, sample, corpus):
    overlapping_docs = [
        (100 + n, " ".join(generate_text(7, 1500).split()[4 * n : 4 * n + 1000]))
        for n in range(60)
    ]
    for source in (sample, corpus(make_edge_case_documents() + overlapping_docs)):
        expected = compute_reference_clusters(
            read_rows(source, "documents", "doc_id", "text")
        )
        assert_same_rows(collect_sorted_rows(simhash_classes(spark, source)), expected)


@pytest.mark.parametrize(
    ("distance", "bucket_entries"), [(3, 256), (3, 2), (4, 8), (1, 1), (0, 256)]
)
def test_hamming_pairs_are_exact_with_skewed_buckets(spark, distance, bucket_entries):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for flippable_bits in (
        range(64),
        range(12),
        range(26, 38),
        range(52, 64),
        range(0, 64, 6),
    ):
        centre = rng.getrandbits(64)
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    pairs = find_hamming_pairs(fingerprints_df, distance, bucket_entries).collect()
    assert {(min(pair), max(pair)) for pair in pairs} == find_close_pairs(
        fingerprints, distance
    )


@pytest.mark.parametrize(
    ("bucket_entries", "hot_key_rows"), [(256, "200000"), (8, "20")]
)
def test_hamming_join_broadcasts_neither_side_even_for_small_input(
    spark, target, bucket_entries, hot_key_rows
):
    session = clone_session(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows})
    session.range(40).toDF("fingerprint").write.parquet(target)
    pairs_df = find_hamming_pairs(session.read.parquet(target), 3, bucket_entries)
    assert {(min(pair), max(pair)) for pair in pairs_df.collect()} == find_close_pairs(
        range(40), 3
    )
    assert not re.search("BroadcastHashJoin.*Inner", get_query_plan(pairs_df))


def test_adds_group_aggregates_without_broadcast(spark):
    result_df = add_group_aggregates(
        spark.range(6).selectExpr("id", "id % 2 AS parity"),
        ["parity"],
        least=F.min("id"),
    )
    assert collect_sorted_rows(result_df, "id", "least") == [
        (n, n % 2) for n in range(6)
    ]
    assert "Broadcast" not in get_query_plan(result_df)


def test_connected_components_of_long_chain_large_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1500, 2500)),
        (9000, 9000),
    ]
    edges += [(rng.randint(3000, 3400), rng.randint(3000, 3400)) for _ in range(220)]
    expected = sorted(
        (node, root)
        for node, root in compute_reference_roots(edges).items()
        if node != root
    )
    assert (
        collect_sorted_rows(
            find_connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_assigns_clusters_to_documents_without_broadcast(spark, corpus):
    documents = [
        (1, generate_text(1, 3000)),
        (2, generate_text(1, 3000) + " x"),
        (3, generate_text(2, 100)),
    ]
    clusters_df = simhash_classes(spark, corpus(documents))
    assert_same_rows(
        collect_sorted_rows(clusters_df), compute_reference_clusters(documents)
    )
    assert "Broadcast" not in get_query_plan(clusters_df)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 100)
    documents = [
        (5, text),
        (3, text.upper() + " x"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (8, "b"),
    ]
    documents += [(9, None), (10, "")]
    docs_df = make_documents_df(spark, documents)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "row"),
        [(*documents[n], "row") for n in (1, 3, 5, 6)],
    )
