"""Approximate nearest neighbour search by cosine, using an IVF index and adaptive dimension scans.

Vector and query tables have the columns ``vec_id`` and ``embedding``. A row is skipped if its id
or vector is null, or if the vector is empty, all zeros, or has a null or non-finite component.
Shorter vectors are zero-padded. Duplicate rows count once, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.arrays import expand_indices, lengths_to_offsets, flag_run_starts
from claimlake.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    TopKNeighbours,
    as_matrix,
    to_column_blocks,
    find_candidate_pairs,
    normalize_rows,
)
from claimlake.operators.dedup import broadcast_if_small
from claimlake.runtime import materialize_as_table

# A random rotation matrix, and the rotated unit-length centroid of each inverted list.
Quantizer = tuple[np.ndarray, np.ndarray]

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_PROBE_SCHEMA = "shard long, vec_id long, vector {vector}, lists array<long>"
_ROWS_PER_CHUNK = 1024
_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index that assigns each vector to the list of its nearest centroid.

    Lists are concatenated and split into equal-sized shards, so a large list spans several shards.

    Attributes:
        entries: a materialized table of ``vec_id``, ``vector`` and ``list``.
        quantizer: the broadcast ``Quantizer``.
        list_offsets: the start offset of each list, followed by the end offset of the last.
        dimensions: the padded length of the vectors.
        max_k: the maximum number of neighbours a search may request.
    """

    entries: DataFrame
    quantizer: Broadcast
    list_offsets: np.ndarray
    dimensions: int
    max_k: int


def build_index(
    vectors: DataFrame, max_k: int = 100, sample_values: int = 1 << 22
) -> VectorIndex:
    """Build an IVF index with about sqrt(n) inverted lists for n vectors.

    Identical vectors tie, and ties go to the smaller id. Only the ``max_k + 1`` smallest ids in a
    group of duplicates can therefore be returned as neighbours, so only those are indexed.

    Args:
        vectors: the vectors to index; see the module docstring for the schema.
        max_k: the maximum number of neighbours a search may request.
        sample_values: the maximum number of components in the sample used to fit the centroids.
    """
    rows = materialize_as_table(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), max_k + 1)
    )
    n_rows, max_length = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = BLOCK_DIMENSIONS * math.ceil((max_length or 1) / BLOCK_DIMENSIONS)
    sample = _sample(rows, n_rows, max(1, sample_values // dimensions))
    n_lists = max(1, min(math.isqrt(n_rows), len(sample) // _SAMPLE_ROWS_PER_LIST))
    fitted = _fit_quantizer(as_matrix(sample["vector"], dimensions), n_lists)
    quantizer = vectors.sparkSession.sparkContext.broadcast(fitted)

    @F.arrow_udf("long")
    def nearest_list(batch: pa.Array) -> pa.Array:
        chunks = (
            as_matrix(batch[chunk], dimensions) for chunk in _chunk_slices(len(batch))
        )
        nearest = [
            _centroid_similarities(quantizer.value, chunk).argmax(axis=1)
            for chunk in chunks
        ]
        return pa.array(np.concatenate(nearest))

    assigned = rows.select("vec_id", "vector", nearest_list("vector").alias("list"))
    entries = materialize_as_table(assigned)
    sizes = dict(entries.groupBy("list").count().collect())
    offsets = lengths_to_offsets(
        np.array([sizes.get(list_id, 0) for list_id in range(n_lists)])
    )
    return VectorIndex(entries, quantizer, offsets, dimensions, max_k)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    probes: int | None = None,
    confidence: float = 2.1,
    shard_values: int = 1 << 19,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, excluding vectors with its own id.

    Each query is sent once to every shard that holds one of its probed lists. A shard's queries
    are split into blocks, which bounds the number of vectors and queries per task. A query probes
    additional lists until they hold ``k`` other vectors. Empty tables, and queries with more
    dimensions than the index, produce no rows.

    Args:
        index: an index from ``build_index``.
        queries: the query vectors; see the module docstring for the schema.
        k: the number of neighbours per query, at most the index's ``max_k``.
        probes: the number of lists to scan per query. Defaults to the result of ``tune_probes``.
        confidence: higher values prune candidates later and miss fewer true neighbours.
        shard_values: the maximum number of vector components per shard, and the approximate
            maximum per query block.

    Returns:
        ``query_id``, ``rank`` (1-based, ties to the smaller id), ``vec_id`` and ``score``, the
        cosine similarity of the original vectors in double precision.
    """
    if not 1 <= k <= index.max_k:
        raise ValueError(f"k must be between 1 and {index.max_k}")
    probes = probes or tune_probes(index, queries, k)
    max_rows = max(1, shard_values // index.dimensions)
    quantizer = index.quantizer
    n_indexed = max(1, int(index.list_offsets[-1]))
    shard_rows = math.ceil(n_indexed / math.ceil(n_indexed / max_rows))
    route = partial(
        _route_queries, quantizer, index.list_offsets, shard_rows, probes, k
    )
    valid_queries = _filter_valid_queries(index, queries).distinct()
    routed = valid_queries.mapInArrow(
        route, _PROBE_SCHEMA.format_map(dict(valid_queries.dtypes))
    )
    blocks = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / max_rows).alias("blocks")
    )
    blocks = broadcast_if_small(materialize_as_table(blocks))
    salted = routed.join(blocks, "shard").withColumn(
        "block", F.pmod(F.hash("vec_id"), "blocks")
    )

    offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in index.list_offsets)})"
    )
    start = offsets[F.col("list")]
    end = offsets[F.col("list") + 1]
    slot = start + F.pmod(F.xxhash64("vec_id"), end - start)
    probed = index.entries.withColumn("shard", F.floor(slot / shard_rows)).join(
        blocks, "shard"
    )
    shards = probed.withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    ).drop("blocks")

    def scan(shard: pa.Table, shard_queries: pa.Table) -> pa.Table:
        return _scan_shard(quantizer.value, shard, shard_queries, k, confidence)

    cogrouped = shards.groupBy("shard", "block").cogroup(
        salted.groupBy("shard", "block")
    )
    return _select_top_k(cogrouped.applyInArrow(scan, _NEIGHBOUR_SCHEMA), k)


def tune_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_rows: int = 256,
) -> int:
    """Return the minimum number of lists to probe to reach the target ``recall``.

    The ground truth is a brute-force search of the whole index for at most ``sample_rows`` queries.
    """
    valid_queries = _filter_valid_queries(index, queries)
    sample = _sample(valid_queries, valid_queries.count(), sample_rows)
    if not len(sample):
        return 1
    ids = sample["vec_id"].to_numpy()
    matrix = as_matrix(sample["vector"], index.dimensions)
    candidates = index.entries.mapInArrow(
        partial(_brute_force, ids, matrix, k), f"{_NEIGHBOUR_SCHEMA}, list long"
    )
    ground_truth = _select_top_k(candidates, k).toArrow()
    if not len(ground_truth):
        return 1
    ranks = np.argsort(
        np.argsort(-_centroid_similarities(index.quantizer.value, matrix), axis=1),
        axis=1,
    )
    query = pc.index_in(ground_truth["query_id"], pa.array(ids)).to_numpy()
    return (
        int(
            np.quantile(
                ranks[query, ground_truth["list"].to_numpy()], recall, method="higher"
            )
        )
        + 1
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid rows. Floats are shuffled as is, and widened to double only within tasks."""
    [(_, input_type)] = vectors.select("embedding").dtypes
    dtype = input_type if input_type == "array<float>" else "array<double>"
    typed = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast(dtype).alias("vector"),
    )
    finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    nonzero = F.exists("vector", lambda value: value != 0)
    return typed.filter(F.col("vec_id").isNotNull() & finite & nonzero)


def _limit_duplicate_vectors(rows: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` smallest distinct ids per group of identical vectors, in one shuffle."""
    window = Window.partitionBy("hash", "vector").orderBy("vec_id")
    hashed = rows.withColumn("hash", F.xxhash64("vector"))
    limited = hashed.withColumn("copy", F.dense_rank().over(window)).filter(
        F.col("copy") <= limit
    )
    with_previous_id = limited.withColumn("before", F.lag("vec_id").over(window))
    return with_previous_id.filter("before IS DISTINCT FROM vec_id").select(
        "vec_id", "vector"
    )


def _filter_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return _filter_valid_vectors(queries).filter(F.size("vector") <= index.dimensions)


def _sample(rows: DataFrame, n_rows: int, limit: int) -> pa.Table:
    """Sample at most ``limit`` of the ``n_rows`` rows deterministically, by a hash of the id."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, 1)))
    sampled = rows.filter(bucket < 2 * limit).orderBy(bucket, "vec_id").limit(limit)
    return sampled.select("vec_id", "vector").toArrow()


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(nearest_first).alias("rank")
    return candidates.select("query_id", rank, *candidates.columns[1:]).filter(
        F.col("rank") <= k
    )


def _chunk_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, n_rows, _ROWS_PER_CHUNK)
    ]


def _normalize_and_rotate(quantizer: Quantizer, matrix: np.ndarray) -> np.ndarray:
    return (normalize_rows(matrix) @ quantizer[0]).astype(np.float32)


def _centroid_similarities(quantizer: Quantizer, matrix: np.ndarray) -> np.ndarray:
    return _normalize_and_rotate(quantizer, matrix) @ quantizer[1].T


def _fit_quantizer(sample: np.ndarray, n_lists: int) -> Quantizer:
    """Fit spherical k-means, initialized from the first rows of the randomly ordered sample."""
    dimensions = sample.shape[1]
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )
    centroids = np.zeros((n_lists, dimensions), np.float32)
    points = _normalize_and_rotate((rotation, centroids), sample)
    centroids[: len(points)] = points[:n_lists]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in _chunk_slices(len(points)):
            np.add.at(sums, (points[chunk] @ centroids.T).argmax(axis=1), points[chunk])
        nonzero = sums.any(axis=1)
        centroids[nonzero] = normalize_rows(sums[nonzero])
    return rotation, centroids


def _route_queries(
    quantizer: Broadcast,
    list_offsets: np.ndarray,
    shard_rows: int,
    probes: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, with the lists to probe in that shard."""
    sizes = np.diff(list_offsets)
    first_shard = list_offsets[:-1] // shard_rows
    shard_count = np.where(
        sizes > 0, (list_offsets[1:] - 1) // shard_rows - first_shard + 1, 0
    )
    for batch in (
        full[chunk] for full in batches for chunk in _chunk_slices(len(full))
    ):
        matrix = as_matrix(batch["vector"], len(quantizer.value[0]))
        ranked_lists = np.argsort(
            -_centroid_similarities(quantizer.value, matrix), axis=1
        )
        preceding_rows = np.cumsum(sizes[ranked_lists], axis=1) - sizes[ranked_lists]
        query, rank = np.nonzero(
            (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
        )
        lists = ranked_lists[query, rank]
        probe, shard_offset = expand_indices(shard_count[lists])
        query, lists, shard = (
            query[probe],
            lists[probe],
            first_shard[lists[probe]] + shard_offset,
        )
        order = np.lexsort((query, shard))
        starts = np.flatnonzero(flag_run_starts(shard[order], query[order]))
        probe_lists = pa.ListArray.from_arrays(
            np.append(starts, len(order)), lists[order]
        )
        for groups in _chunk_slices(len(starts)):
            first_idx = order[starts[groups]]
            columns = [
                shard[first_idx],
                *batch.take(query[first_idx]).columns,
                probe_lists[groups],
            ]
            yield pa.record_batch(columns, ["shard", "vec_id", "vector", "lists"])


def _scan_shard(
    quantizer: Quantizer,
    shard: pa.Table,
    shard_queries: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    vectors, queries = (
        as_matrix(rows["vector"], len(quantizer[0])) for rows in (shard, shard_queries)
    )
    top_k = TopKNeighbours(shard_queries["vec_id"].to_numpy(), queries, k)
    if len(vectors) and len(queries):
        vector_blocks = to_column_blocks(_normalize_and_rotate(quantizer, vectors))
        query_blocks = to_column_blocks(_normalize_and_rotate(quantizer, queries))
        ids = shard["vec_id"].to_numpy()
        list_ids = shard["list"].to_numpy()
        probe_lists = pc.list_flatten(shard_queries["lists"]).to_numpy()
        probe_queries = pc.list_parent_indices(shard_queries["lists"]).to_numpy()
        for list_id in np.intersect1d(list_ids, probe_lists):
            query_idx = probe_queries[probe_lists == list_id]
            vector_idx = np.flatnonzero(list_ids == list_id)
            for query_chunk, vector_chunk in product(
                _chunk_slices(len(query_idx)), _chunk_slices(len(vector_idx))
            ):
                left = query_idx[query_chunk]
                right = vector_idx[vector_chunk]
                query, vector, distance = find_candidate_pairs(
                    query_blocks[:, left],
                    vector_blocks[:, right],
                    top_k.radius(left),
                    confidence,
                )
                top_k.offer((left[query], right[vector], distance), ids, vectors)
    return pa.table(top_k.found())


def _brute_force(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        lists = batch["list"].to_numpy()
        scores = (
            normalize_rows(queries)
            @ normalize_rows(as_matrix(batch["vector"], queries.shape[1])).T
        )
        top_idx = np.argpartition(-scores, min(k, len(ids) - 1), axis=1)[:, : k + 1]
        query, position = np.nonzero(ids[top_idx] != query_ids[:, None])
        vector = top_idx[query, position]
        columns = [query_ids[query], ids[vector], scores[query, vector], lists[vector]]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score", "list"])
