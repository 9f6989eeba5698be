"""Scan vectors one block of dimensions at a time, pruning distant candidates early.

After a random rotation, the squared distance over the first d of D dimensions, scaled by D / d,
estimates the full squared distance with an error that shrinks with sqrt(d). This allows a
hypothesis test after every block (Gao and Long, "High-Dimensional Approximate Nearest Neighbor
Search", 2023).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlake.llm.arrays import expand_indices

BLOCK_DIMENSIONS = 16

# Allows for rounding error in single-precision distances between unit vectors.
_ROUNDING_TOLERANCE = 2e-5
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
_DENSE_THRESHOLD = 0.05
_MAX_VALUES_PER_CHUNK = 1 << 21


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosines and avoids overflow when squaring.
    """
    matrix = np.zeros((len(vectors), dimensions))
    matrix[expand_indices(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Rearrange rows into a [block, row, dimension] layout so that each block is contiguous."""
    blocks = rotated.reshape(len(rotated), -1, BLOCK_DIMENSIONS)
    return np.ascontiguousarray(blocks.transpose(1, 0, 2), np.float32)


def find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, radius: np.ndarray, confidence: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, vector index and squared distance of each pair that is not pruned.

    Args:
        queries, vectors: rotated unit vectors in the ``to_column_blocks`` layout.
        radius: squared distance threshold for each query.
        confidence: margin by which an estimate must exceed the radius for the pair to be pruned,
            in units of the estimate's error.
    """
    scanned_dims = BLOCK_DIMENSIONS * np.arange(1, len(queries) + 1)
    factors = np.minimum(
        1,
        scanned_dims / scanned_dims[-1] * (1 + confidence / np.sqrt(scanned_dims)) ** 2,
    )
    blocks = zip(queries, vectors, np.outer(factors, radius) + _ROUNDING_TOLERANCE)

    distances = np.zeros((queries.shape[1], vectors.shape[1]), np.float32)
    is_candidate = np.ones(distances.shape, bool)
    for query_block, vector_block, threshold in blocks:
        distances += (
            _squared_norms(query_block)[:, None]
            + _squared_norms(vector_block)
            - 2 * query_block @ vector_block.T
        )
        is_candidate &= distances <= threshold[:, None]
        if is_candidate.mean() < _DENSE_THRESHOLD:
            break
    (query_idx, vector_idx), distance = (
        np.nonzero(is_candidate),
        distances[is_candidate],
    )
    for query_block, vector_block, threshold in blocks:
        distance += _squared_norms(query_block[query_idx] - vector_block[vector_idx])
        passed = distance <= threshold[query_idx]
        query_idx = query_idx[passed]
        vector_idx = vector_idx[passed]
        distance = distance[passed]
    return query_idx, vector_idx, distance


class TopKNeighbours:
    """Running top ``k`` neighbours per query, ranked by exact cosine similarity and then by id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._scores = np.full((len(queries), k), -np.inf)
        self._ids = np.zeros((len(queries), k), np.int64)

    def radius(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the maximum squared distance between unit vectors for entering the top ``k``."""
        return np.maximum(0, 2 - 2 * self._scores[query_idx, -1])

    def offer(
        self,
        pairs: tuple[np.ndarray, np.ndarray, np.ndarray],
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Merge (query, vector, approximate distance) candidates, excluding self-matches by id."""
        query_idx, vector_idx, distance = pairs
        order = np.lexsort((distance, query_idx))
        order = order[ids[vector_idx[order]] != self._query_ids[query_idx[order]]]
        query_idx = query_idx[order]
        vector_idx = vector_idx[order]
        distance = distance[order]
        unique_queries, starts, counts = np.unique(
            query_idx, return_index=True, return_counts=True
        )
        kth_distance = distance[starts + np.minimum(counts, self._k) - 1]
        within_cutoff = (
            distance <= np.repeat(kth_distance, counts) + _ROUNDING_TOLERANCE
        )
        query_idx = query_idx[within_cutoff]
        vector_idx = vector_idx[within_cutoff]

        scores = np.append(
            self._scores[unique_queries], self._cosines(query_idx, vector_idx, vectors)
        )
        candidate_ids = np.append(self._ids[unique_queries], ids[vector_idx])
        candidate_queries = np.append(np.repeat(unique_queries, self._k), query_idx)
        order = np.lexsort((candidate_ids, -scores, candidate_queries))
        top_k = order[
            np.searchsorted(candidate_queries[order], unique_queries)[:, None]
            + np.arange(self._k)
        ]
        self._scores[unique_queries], self._ids[unique_queries] = (
            scores[top_k],
            candidate_ids[top_k],
        )

    def found(self) -> pa.RecordBatch:
        """Return the current neighbours as ``query_id``, ``vec_id`` and ``score``."""
        query_idx, rank = np.nonzero(np.isfinite(self._scores))
        columns = [
            self._query_ids[query_idx],
            self._ids[query_idx, rank],
            self._scores[query_idx, rank],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _cosines(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(query_idx))
        chunk_size = max(1, _MAX_VALUES_PER_CHUNK // vectors.shape[1])
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            left = self._queries[query_idx[chunk]]
            right = vectors[vector_idx[chunk]]
            norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
                (right * right).sum(axis=1)
            )
            cosines[chunk] = (left * right).sum(axis=1) / norm_products
        return cosines


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
