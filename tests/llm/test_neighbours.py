import numpy as np
import pytest
from pyspark.sql import functions as F

from bordereau.llm import neighbours
from bordereau.llm.dimension_scan import Rotation, Segment, prune_candidate_pairs
from bordereau.llm.neighbours import build_index, search
from bordereau.llm.queries import nearest_neighbours
from tests.llm.support import read_rows
from tests.support import collect_sorted_rows


def verify_and_get_recall(rows, vectors: np.ndarray, k: int = 20) -> float:
    """Verify the ranks and scores for query IDs 0, 20, 40, ... and return the recall against brute-force search."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        ranked = sorted(
            (row for row in rows if row.query_id == query_id), key=lambda row: row.rank
        )
        assert [row.rank for row in ranked] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in ranked] == sorted(
            (-scores[row.vec_id], row.vec_id) for row in ranked
        )
        hits += len(
            {row.vec_id for row in ranked}
            & set(np.argsort(-scores, kind="stable")[:k].tolist())
        )
    return hits / len(rows)


def test_recall_on_sample_data(spark, sample_folder):
    source = str(sample_folder / "sf0.1")
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(source, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    rows = nearest_neighbours(spark, source).collect()
    assert 0.95 <= verify_and_get_recall(rows, vectors) == rows[0].audited_recall


def test_recall_with_unequal_norms_and_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_VALUES", 2000)
    monkeypatch.setattr(neighbours, "AUDIT_QUERIES", 50)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(30, 40))[np.arange(2400) % 29]
        + rng.normal(size=(2400, 40)) / 2
    ).round(3)
    vectors *= rng.uniform(0.5, 2, (2400, 1))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id int, embedding array<double>"
    )
    embeddings_df = embeddings_df.withColumns(
        {
            name: F.lit("clash")
            for name in ("list", "vector", "score", "rank", "query_id")
        }
    )
    index = build_index(embeddings_df, segment_vectors=100)
    segment_sizes = [
        len(ids) // 8 for (ids,) in index[40].segments.select("ids").collect()
    ]
    assert sum(segment_sizes) == 2400 and max(segment_sizes) < 150
    result = search(index, embeddings_df.where("vec_id % 20 = 0"), 20)
    assert verify_and_get_recall(
        result.rows.collect(), vectors
    ) >= 0.9 and result.probes < len(index[40].centres)


def test_partial_distance_pruning_drops_most_candidates_and_preserves_recall():
    vectors = np.random.default_rng(0).normal(size=(3000, 64))
    rotation = Rotation.draw(64, 0.002, seed=1)
    segment = Segment.of_vectors(np.arange(2900), vectors[100:], rotation)
    queries = Segment.of_vectors(np.full(100, -1), vectors[:100], rotation)
    scores = queries.originals @ segment.originals.T
    thresholds = np.sort(scores, axis=1)[:, -20]
    rows, columns = prune_candidate_pairs(
        segment, queries, thresholds, rotation.limits[:3]
    )
    assert len(rows) < 0.2 * scores.size
    assert (scores[rows, columns] >= thresholds[rows]).sum() > 0.99 * 100 * 20


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, corpus
):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [3, 0]),
        (2, [2, -1]),
        (3, [-4, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    rows = [
        *valid_rows,
        (None, [8, 8]),
        *((20 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)),
    ]
    actual = collect_sorted_rows(
        nearest_neighbours(spark, corpus(embeddings=rows)),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [(0, 1, 1, 2), (0, 2, 2, 2), (0, 3, 3, -4)]


def test_searches_each_dimensionality_separately(spark, corpus):
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [3, 1]),
        (20, [1, 1, 1]),
        (21, [1, 2, 3]),
        (40, [7]),
        (41, [1, 2, 3, 4]),
    ]
    actual = collect_sorted_rows(
        nearest_neighbours(spark, corpus(embeddings=rows)),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [(0, 1, 2, 3), (0, 2, 1, 2), (20, 1, 21, 6)]


@pytest.mark.parametrize("only_id", [0, 1])
def test_single_vector_has_no_neighbours(spark, corpus, only_id):
    assert nearest_neighbours(spark, corpus(embeddings=[(only_id, [1.0])])).isEmpty()
