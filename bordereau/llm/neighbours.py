"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index.

Centroids are fitted on a bounded sample, and every vector is indexed. Each inverted list is split into segments of
bounded size to handle skew, and consecutive segments are grouped into tiles. A task scans one tile against one block
of queries, a block of dimensions at a time, so a query is shuffled once per tile, along with the ids of the lists it
probes there. Probing runs in increasingly wide rounds, each using the k-th best score so far as a lower bound. The
number of lists to probe is calibrated against brute-force results over all rows for a bounded sample of audit queries.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bordereau.llm.batches import ship_package
from bordereau.llm.dimension_scan import (
    HIT_SCHEMA,
    SEGMENT_SCHEMA,
    Rotation,
    Segment,
    to_matrix,
    empty_hits_table,
    normalize_vectors,
    scan_segments,
    scan_brute_force,
)
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.selection import hash_sample
from bordereau.operators.joins import union_by_name
from bordereau.sources.scratch import materialize_sized

logger = logging.getLogger(__name__)

# Maximum number of scalar values in the centroid training sample: 65,536 vectors of 64 dimensions.
SAMPLE_VALUES = 2**22
SEGMENT_VECTORS = 2048
# Target number of scalar values per tile and per query block.
TASK_VALUES = 2**22
AUDIT_QUERIES = 200
MIN_RECALL = 0.95
SIGNIFICANCE = 0.002

_SAMPLE_PER_LIST = 16
_KMEANS_ITERATIONS = 10
_INITIAL_PROBES = 4
_PROBE_GROWTH_FACTOR = 64
_ROUTING_BATCH_SIZE = 1024
_SEGMENT_ORDER = [("list", "ascending"), ("ids", "ascending")]


@dataclass(frozen=True)
class InvertedLists:
    """IVF index for one vector dimension. Row ``i`` of ``tiles`` holds the tiles containing segments of list ``i``."""

    rotation: Rotation
    centres: np.ndarray
    tiles: RaggedArray
    segments: DataFrame


# Keyed by vector dimension.
VectorIndex = dict[int, InvertedLists]


class Neighbours(NamedTuple):
    """Search results. ``rows`` has ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``recall`` is measured on the audit queries, and ``probes`` is the number of lists probed. With mixed vector
    dimensions, these are the minimum recall and the maximum probe count.
    """

    rows: DataFrame
    probes: int
    recall: float


def build_index(
    embeddings: DataFrame,
    sample_values: int = SAMPLE_VALUES,
    segment_vectors: int = SEGMENT_VECTORS,
    significance: float = SIGNIFICANCE,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid ``embedding`` by its ``vec_id``.

    A row is skipped if its id or vector is null, or if the vector is all zeros or contains a null or non-finite value.
    The inner product is undefined across dimensions, so each dimension is indexed and searched separately. Valid rows
    are deduplicated by id, keeping the smallest vector. Other columns are ignored. With no valid rows, the index is
    empty and searches return no results.
    """
    ship_package(embeddings.sparkSession)
    return {
        dim: _build_lists(
            vectors,
            count,
            Rotation.draw(dim, significance, seed),
            sample_values,
            segment_vectors,
        )
        for dim, (vectors, count) in _group_by_dimension(embeddings).items()
    }


def search(
    index: VectorIndex, queries: DataFrame, k: int, min_recall: float = MIN_RECALL
) -> Neighbours:
    """Find the approximate top ``k`` neighbours of each valid query, by descending inner product, then ascending id.

    A query never matches its own id, and gets all candidates if there are fewer than ``k``. Scores are exact, in double
    precision. The probe count grows until the audit queries reach ``min_recall`` or all lists are probed.
    """
    results = [
        _search_lists(
            index[dim],
            query_df.withColumnRenamed("vec_id", "query_id"),
            count,
            k,
            min_recall,
        )
        for dim, (query_df, count) in _group_by_dimension(queries).items()
        if dim in index
    ]
    rows, probes, recalls = zip(
        Neighbours(_empty_neighbours(queries, k), 0, 1.0), *results
    )
    return Neighbours(union_by_name(*rows), max(probes), min(recalls))


def _group_by_dimension(embeddings: DataFrame) -> dict[int, tuple[DataFrame, int]]:
    """Map each dimension to its valid vectors, deduplicated by id, and their count."""
    rows = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "embedding AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_df = rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    vectors = materialize_sized(
        valid_df.groupBy("vec_id").agg(F.expr("min(vector) AS vector"))
    )
    dim_counts = vectors.groupBy(F.size("vector")).count().collect()
    return {
        dim: (vectors.where(F.size("vector") == dim), count)
        for dim, count in dim_counts
    }


def _build_lists(
    vectors: DataFrame,
    count: int,
    rotation: Rotation,
    sample_values: int,
    segment_vectors: int,
) -> InvertedLists:
    dim = len(rotation.matrix)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    sample = hash_sample(
        vectors, F.xxhash64(F.lit(0), "vec_id"), max(sample_values // dim, 1), count
    ).toArrow()
    num_lists = max(1, min(math.isqrt(count), len(sample) // _SAMPLE_PER_LIST))
    centroids = _fit_centroids(
        normalize_vectors(to_matrix(sample["vector"]))[1], num_lists
    )

    assigned = materialize_sized(
        vectors.withColumn("list", _assign_nearest_list(centroids))
    )
    list_sizes = np.zeros(num_lists, int)
    for list_id, size in assigned.groupBy("list").count().collect():
        list_sizes[list_id] = size
    # Cap segments at twice the average list size, so a skewed list costs no more per task than any other.
    splits = np.ceil(list_sizes / min(segment_vectors, 2 * count / num_lists)).astype(
        int
    )
    cumulative_sizes = np.cumsum(np.repeat(list_sizes // splits.clip(1), splits))
    tile_ids = RaggedArray.of_lengths(
        cumulative_sizes // (min(TASK_VALUES // dim, count // cores) + 1), splits
    )

    def build_segment(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        segment = Segment.of_vectors(
            rows["vec_id"].to_numpy(), to_matrix(rows["vector"]), rotation
        )
        tile = tile_ids.values[tile_ids.offsets[key[0].as_py()] + key[1].as_py()]
        return pa.Table.from_pylist(
            [{"list": key[0], "tile": tile, **segment.to_row()}]
        )

    salted = assigned.withColumn(
        "segment",
        F.expr(f"pmod(hash(vec_id), array({', '.join(map(str, splits))})[list])"),
    )
    segments = salted.groupBy("list", "segment").applyInArrow(
        build_segment, SEGMENT_SCHEMA
    )
    tiles = tile_ids.where(
        (tile_ids.positions() == 0) | (np.diff(tile_ids.values, prepend=0) > 0)
    )
    return InvertedLists(rotation, centroids, tiles, materialize_sized(segments))


def _search_lists(
    index: InvertedLists, queries: DataFrame, count: int, k: int, min_recall: float
) -> Neighbours:
    num_lists, dim = index.centres.shape
    audit_queries = hash_sample(
        queries, F.xxhash64("query_id"), AUDIT_QUERIES, count
    ).toArrow()
    ground_truth = _find_exact_neighbours(index, audit_queries, k)
    target_probes = _estimate_probe_count(
        index, audit_queries, ground_truth, (1 + min_recall) / 2
    )
    top_k = _empty_neighbours(queries, k)
    num_probed = 0
    blocks = math.ceil(count * dim / TASK_VALUES)
    while True:
        probe_range = range(
            num_probed,
            min(target_probes, num_probed * _PROBE_GROWTH_FACTOR or _INITIAL_PROBES),
        )
        top_k = _probe_lists(top_k, index, queries, probe_range, blocks, k)
        num_probed = probe_range.stop
        if num_probed < target_probes:
            continue
        recall = _compute_recall(top_k, ground_truth)
        if recall >= min_recall or num_probed == num_lists:
            break
        target_probes = min(2 * target_probes, num_lists)

    incomplete_queries = queries.join(
        top_k.where(F.col("rank") == k), "query_id", "left_anti"
    )
    if num_probed < num_lists and not incomplete_queries.isEmpty():
        top_k = _probe_lists(
            top_k, index, incomplete_queries, range(num_probed, num_lists), blocks, k
        )
    logger.info(
        "probed %d of %d lists; recall against brute force %.3f",
        num_probed,
        num_lists,
        recall,
    )
    return Neighbours(top_k, num_probed, recall)


def _empty_neighbours(queries: DataFrame, k: int) -> DataFrame:
    return _rank_top_k(
        queries.sparkSession.range(0).selectExpr(
            "id AS query_id", "id AS vec_id", "0D AS score"
        ),
        k,
    )


def _fit_centroids(unit_vectors: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialised from the first rows of a randomly ordered sample."""
    unit_vectors = unit_vectors.astype(np.float32)
    centroids = unit_vectors[:num_lists].copy()
    chunks = np.array_split(unit_vectors, len(unit_vectors) // _ROUTING_BATCH_SIZE + 1)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _rank_lists_by_similarity(
    centroids: np.ndarray, vectors: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Sort list ids by descending cosine similarity per vector. Rounding keeps ties independent of batching."""
    return np.argsort(
        -(normalize_vectors(to_matrix(vectors))[1] @ centroids.T).round(6),
        axis=1,
        kind="stable",
    )


def _split_batches(batches: Iterable) -> Iterator:
    return (
        batch[i : i + _ROUTING_BATCH_SIZE]
        for batch in batches
        for i in range(0, len(batch), _ROUTING_BATCH_SIZE)
    )


def _assign_nearest_list(centroids: np.ndarray) -> Column:
    def assign_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(batches):
            yield pa.array(np.int32(_rank_lists_by_similarity(centroids, batch)[:, 0]))

    return F.arrow_udf(assign_lists, "int").asNondeterministic()("vector")


def _route_queries(
    queries: DataFrame, centroids: np.ndarray, tiles: RaggedArray, probe_range: range
) -> DataFrame:
    """Return one row per query and ``tile``, with the tile's ``lists`` whose similarity rank is in ``probe_range``."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            list_ids = np.sort(
                _rank_lists_by_similarity(centroids, batch["vector"])[
                    :, probe_range.start : probe_range.stop
                ]
            ).ravel()
            tile_ids = tiles.take(list_ids)
            query_indices = tile_ids.owners() // len(probe_range)
            lists = np.repeat(np.int32(list_ids), tile_ids.lengths)
            starts = np.flatnonzero(
                np.diff(query_indices, prepend=-1)
                | np.diff(tile_ids.values, prepend=-1)
            )
            lists_by_tile = RaggedArray(lists, np.append(starts, len(lists))).to_lists()
            rows = batch.take(query_indices[starts]).append_column(
                "tile", pa.array(tile_ids.values[starts])
            )
            yield rows.append_column("lists", lists_by_tile)

    return queries.mapInArrow(
        route_batches,
        f"{queries.schema.toNullable().toDDL()}, tile long, lists array<int>",
    )


def _probe_lists(
    top_k: DataFrame,
    index: InvertedLists,
    queries: DataFrame,
    probe_range: range,
    blocks: int,
    k: int,
) -> DataFrame:
    """Probe each query's lists whose similarity rank is in ``probe_range`` and merge the hits into ``top_k``."""
    rotation, keys = index.rotation, ["tile", "block"]
    bounds = top_k.where(F.col("rank") == k).selectExpr("query_id", "score AS floor")
    with_bounds = queries.join(bounds, "query_id", "left").withColumn(
        "floor", F.expr("coalesce(floor, double('-inf'))")
    )
    probes = _route_queries(
        with_bounds, index.centres, index.tiles, probe_range
    ).withColumn("block", F.pmod(F.hash("query_id"), blocks))
    replicated = index.segments.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )

    def scan_tile(segment_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        segments = (
            (row["list"], Segment.of_row(row))
            for row in segment_rows.sort_by(_SEGMENT_ORDER).to_pylist()
        )
        return (
            scan_segments(segments, query_rows, rotation, k)
            if len(query_rows)
            else empty_hits_table()
        )

    # Set the partition count explicitly: AQE would coalesce by byte size, a poor proxy for compute cost here.
    num_partitions = 2 * blocks * (int(index.tiles.values.max()) + 1)
    segment_groups, query_groups = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (replicated, probes)
    )
    hits = segment_groups.cogroup(query_groups).applyInArrow(scan_tile, HIT_SCHEMA)
    return materialize_sized(_rank_top_k(top_k.drop("rank").unionByName(hits), k))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Rank hits and keep the top ``k`` per query. Spark also applies the limit in each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), *hits.columns[1:]).where(
        F.col("rank") <= k
    )


def _find_exact_neighbours(
    index: InvertedLists, audit_queries: pa.Table, k: int
) -> pa.Table:
    """Find the audit queries' exact top ``k`` by brute force over all segments, with each neighbour's ``list``."""
    queries = Segment.of_vectors(
        audit_queries["query_id"].to_numpy(),
        to_matrix(audit_queries["vector"]),
        index.rotation,
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = empty_hits_table().append_column("list", pa.array([], pa.int64()))
        for row in (row for batch in batches for row in batch.to_pylist()):
            hits = scan_brute_force(Segment.of_row(row), queries, k)
            top_k = pa.concat_tables(
                [
                    top_k,
                    hits.append_column(
                        "list", pa.array(np.full(len(hits), row["list"]))
                    ),
                ]
            )
            top_k = top_k.sort_by(
                [
                    ("query_id", "ascending"),
                    ("score", "descending"),
                    ("vec_id", "ascending"),
                ]
            )
            query_ids = top_k["query_id"].to_numpy()
            top_k = top_k.filter(
                np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
            )
        yield from top_k.to_batches()

    return _rank_top_k(
        index.segments.mapInArrow(scan_partition, f"{HIT_SCHEMA}, list long"), k
    ).toArrow()


def _estimate_probe_count(
    index: InvertedLists,
    audit_queries: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> int:
    """Estimate the minimum number of lists to probe per query to reach ``target_recall``."""
    list_ranks = _rank_lists_by_similarity(
        index.centres, audit_queries["vector"]
    ).argsort(axis=1)
    ranks_by_query = dict(zip(audit_queries["query_id"].to_pylist(), list_ranks))
    required_probes = [
        ranks_by_query[row["query_id"]][row["list"]] + 1
        for row in ground_truth.to_pylist()
    ]
    return int(np.quantile(required_probes or [1], target_recall, method="higher"))


def _compute_recall(top_k: DataFrame, ground_truth: pa.Table) -> float:
    if not len(ground_truth):
        return 1.0
    expected = F.broadcast(
        top_k.sparkSession.createDataFrame(ground_truth.select(["query_id", "vec_id"]))
    )
    return top_k.join(expected, ["query_id", "vec_id"], "left_semi").count() / len(
        ground_truth
    )
