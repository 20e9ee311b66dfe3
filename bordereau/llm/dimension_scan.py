"""Vector index segment scan that prunes candidates early to read as few dimensions as possible.

Unit vectors are randomly rotated and stored in column blocks. After the rotation, the first ``d`` of ``D`` dimensions
hold a Beta(d / 2, (D - d) / 2) fraction of the squared distance between two unit vectors. After each block, a candidate
is pruned if its partial distance rejects the hypothesis that it beats the query's score threshold (``floor``).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_DIMENSIONS = 16
SEGMENT_SCHEMA = (
    "list int, tile long, ids binary, norms binary, blocks binary, originals binary"
)
HIT_SCHEMA = "query_id long, vec_id long, score double"

# Queries per pass over a segment, and pairs per gather; together with the segment size they bound a task's memory.
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
# While more than this fraction of pairs is active, a dense matrix product per block is cheaper than gathering them.
_DENSITY_THRESHOLD = 0.2
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Rotation:
    """A random orthogonal matrix padded to whole blocks, and the maximum distance fraction allowed after each block."""

    matrix: np.ndarray
    limits: np.ndarray

    @classmethod
    def draw(cls, dimensions: int, significance: float, seed: int) -> "Rotation":
        """Sample a rotation. ``significance`` is the per-test probability of pruning a candidate at the threshold."""
        matrix, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        )
        block_ends = range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS)
        limits = [
            _beta_quantile(end / 2, (dimensions - end) / 2, 1 - significance)
            for end in block_ends
        ]
        return cls(
            np.pad(matrix, ((0, 0), (0, -dimensions % BLOCK_DIMENSIONS))),
            np.float32([*limits, 1]),
        )

    def in_blocks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate unit vectors and return them indexed by block, vector and dimension."""
        rotated = (unit_vectors @ self.matrix).reshape(
            len(unit_vectors), -1, BLOCK_DIMENSIONS
        )
        return np.ascontiguousarray(rotated.transpose(1, 0, 2), np.float32)


@dataclass(frozen=True)
class Segment:
    ids: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray
    originals: np.ndarray

    @classmethod
    def of_vectors(
        cls, ids: np.ndarray, vectors: np.ndarray, rotation: Rotation
    ) -> "Segment":
        norms, unit_vectors = normalize_vectors(vectors)
        return cls(ids, norms, rotation.in_blocks(unit_vectors), vectors)

    @classmethod
    def of_row(cls, row: dict) -> "Segment":
        ids = np.frombuffer(row["ids"], np.int64)
        blocks = np.frombuffer(row["blocks"], np.float32).reshape(
            -1, len(ids), BLOCK_DIMENSIONS
        )
        return cls(
            ids,
            np.frombuffer(row["norms"]),
            blocks,
            np.frombuffer(row["originals"]).reshape(len(ids), -1),
        )

    def take(self, rows: np.ndarray) -> "Segment":
        return Segment(
            self.ids[rows], self.norms[rows], self.blocks[:, rows], self.originals[rows]
        )

    def to_row(self) -> dict:
        return {name: values.tobytes() for name, values in vars(self).items()}


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    flat = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).flatten()
    return flat.to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2 norms and unit vectors. Vectors are scaled first to avoid overflow and underflow when squaring."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return (scales * scaled_norms)[:, 0], vectors / scales / scaled_norms


def empty_hits_table() -> pa.Table:
    return pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    ).empty_table()


def scan_segments(
    segments: Iterable[tuple[int, Segment]],
    queries: pa.Table,
    rotation: Rotation,
    k: int,
) -> pa.Table:
    """Return each query's top hits from the segments of its probed ``lists``, with exact inner products.

    A query's score threshold starts at its ``floor`` and rises to the ``k``-th best score as hits are found.
    """
    queries = queries.sort_by("query_id")
    all_queries = Segment.of_vectors(
        queries["query_id"].to_numpy(), to_matrix(queries["vector"]), rotation
    )
    lists = queries["lists"].combine_chunks()
    order = np.argsort(lists.flatten(), kind="stable")
    list_ids = lists.flatten().to_numpy()[order]
    query_rows = lists.value_parent_indices().to_numpy()[order]
    top_scores = np.repeat(queries["floor"].to_numpy()[:, None], k, axis=1)
    results = [empty_hits_table()]
    for list_id, segment in segments:
        probing_rows = query_rows[
            slice(*np.searchsorted(list_ids, [list_id, list_id + 1]))
        ]
        for start in range(0, len(probing_rows), _QUERY_BATCH_SIZE):
            rows = probing_rows[start : start + _QUERY_BATCH_SIZE]
            batch = all_queries.take(rows)
            thresholds = top_scores[rows, 0]
            results.append(
                select_top_k_hits(
                    segment,
                    batch,
                    *prune_candidate_pairs(segment, batch, thresholds, rotation.limits),
                    thresholds,
                    k,
                )
            )
            hit_rows = np.searchsorted(batch.ids, results[-1]["query_id"])
            scores = np.full((len(rows), k), -np.inf)
            scores[
                hit_rows, np.arange(len(hit_rows)) - np.searchsorted(hit_rows, hit_rows)
            ] = results[-1]["score"].to_numpy()
            top_scores[rows] = np.sort(np.hstack((top_scores[rows], scores)))[:, k:]
    hits = pa.concat_tables(results).combine_chunks()
    return hits.filter(
        hits["score"].to_numpy()
        >= top_scores[np.searchsorted(all_queries.ids, hits["query_id"]), 0]
    )


def prune_candidate_pairs(
    segment: Segment, queries: Segment, thresholds: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the partial distance test after every block."""
    # An inner product meets the threshold if and only if the two unit vectors are within this squared distance.
    with np.errstate(over="ignore"):
        min_cosines = (thresholds / queries.norms)[:, None] / segment.norms
    bounds = (2 + _ROUNDING_TOLERANCE - 2 * min_cosines.clip(-1e6, 1e6)).astype(
        np.float32
    )
    block_iter = zip(queries.blocks, segment.blocks, limits)
    distances = np.zeros_like(bounds)
    is_active = queries.ids[:, None] != segment.ids
    for query_block, index_block, limit in block_iter:
        distances += (
            np.square(query_block).sum(axis=1)[:, None]
            + np.square(index_block).sum(axis=1)
            - 2 * query_block @ index_block.T
        )
        is_active &= distances <= limit * bounds
        if np.count_nonzero(is_active) < _DENSITY_THRESHOLD * is_active.size:
            break
    pairs = np.flatnonzero(is_active)
    distances = distances.take(pairs)
    bounds = bounds.take(pairs)
    rows, columns = np.divmod(pairs, len(segment.ids))
    for query_block, index_block, limit in block_iter:
        diffs = query_block.take(rows, axis=0) - index_block.take(columns, axis=0)
        distances += np.einsum("pd,pd->p", diffs, diffs)
        passed = np.flatnonzero(distances <= limit * bounds)
        rows = rows[passed]
        columns = columns[passed]
        distances = distances[passed]
        bounds = bounds[passed]
    return rows, columns


def select_top_k_hits(
    segment: Segment,
    queries: Segment,
    rows: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> pa.Table:
    """Rescore pairs on the original vectors and return each query's top ``k`` hits that meet its threshold.

    Each pair is summed separately so that identical vectors tie exactly.
    """
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = (
            queries.originals[rows[batch]] * segment.originals[columns[batch]]
        ).sum(axis=1)
    order = np.lexsort((segment.ids[columns], -scores, rows))
    rows = rows[order]
    columns = columns[order]
    scores = scores[order]
    keep = (np.arange(len(rows)) - np.searchsorted(rows, rows) < k) & (
        scores >= thresholds[rows]
    )
    return pa.table(
        {
            "query_id": queries.ids[rows[keep]],
            "vec_id": segment.ids[columns[keep]],
            "score": scores[keep],
        }
    )


def scan_brute_force(segment: Segment, queries: Segment, k: int) -> pa.Table:
    """Return each query's top ``k`` hits in the segment by brute force."""
    products = np.where(
        queries.ids[:, None] == segment.ids,
        -np.inf,
        queries.originals @ segment.originals.T,
    )
    kth_scores = np.sort(products, axis=1)[:, -min(k, len(segment.ids))]
    tolerance = 1e-9 * queries.norms * segment.norms.max()
    rows, columns = np.nonzero(products > (kth_scores - tolerance)[:, None])
    return select_top_k_hits(
        segment, queries, rows, columns, np.full(len(kth_scores), -np.inf), k
    )


def _beta_quantile(a: float, b: float, probability: float) -> float:
    grid = (np.arange(10_000) + 0.5) / 10_000
    log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
    cumulative = np.cumsum(np.exp(log_density - log_density.max()))
    return grid[np.searchsorted(cumulative, probability * cumulative[-1])]
