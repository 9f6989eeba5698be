"""Tests for nearest-neighbour search: recall, exact scores and early candidate pruning."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimlake.llm import dimension_scan, queries
from claimlake.llm.neighbours import build_index, search, tune_probes
from tests.comparing import collect_rows
from tests.llm.made_up import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(40, dimensions))
    return centroids[rng.integers(0, 40, count)] + 0.3 * rng.normal(
        size=(count, dimensions)
    )


def collect_neighbours(df):
    neighbours_by_query = defaultdict(list)
    for row in collect_rows(df.orderBy("query_id", "rank")):
        neighbours_by_query[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(neighbours_by_query[row["query_id"]])
    return neighbours_by_query


def compute_recall(neighbours_by_query, matrix):
    unit_vectors = dimension_scan.normalize_rows(matrix)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable")
            if vec_id != query_id
        ][:5]
        assert [score for _, score in neighbours] == pytest.approx(
            sorted((similarities[vec_id] for vec_id, _ in neighbours), reverse=True),
            abs=1e-12,
        )
        hits += len(set(ground_truth) & {vec_id for vec_id, _ in neighbours})
    return hits / (5 * len(neighbours_by_query))


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    neighbours = collect_neighbours(queries.nearest_neighbours(spark, sample_dir))
    assert list(neighbours) == list(range(0, len(embeddings), 50))
    assert (
        compute_recall(neighbours, np.array(embeddings["embedding"].to_pylist())) >= 0.9
    )


def test_clustered_vectors_need_few_probes_with_small_shards_and_many_duplicates(spark):
    matrix = make_clustered_vectors(4000, 40)
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + np.random.default_rng(0).normal(
        0, 1e-4, matrix[1::6].shape
    )
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, max_k=5)
    queries_df = vectors_df.filter("vec_id % 10 = 0 OR vec_id < 40")
    probes = tune_probes(index, queries_df, 5)
    assert probes < len(index.list_offsets) / 4
    neighbours = collect_neighbours(
        search(index, queries_df, probes=probes, shard_values=48 * 200)
    )
    assert [vec_id for vec_id, _ in neighbours[3]] == [0, 6, 9, 12, 15]
    assert [vec_id for vec_id, _ in neighbours[3000]] == [0, 3, 6, 9, 12]
    assert compute_recall(neighbours, matrix) >= 0.95


def test_prunes_distant_vectors_before_reading_last_block():
    unit_vectors = dimension_scan.normalize_rows(make_clustered_vectors(2000, 128))
    distances = ((unit_vectors[:20, None] - unit_vectors) ** 2).sum(axis=2)
    radius = np.sort(distances, axis=1)[:, 10]
    blocks = dimension_scan.to_column_blocks(unit_vectors)

    def find_candidates(vector_blocks):
        pairs = dimension_scan.find_candidate_pairs(
            blocks[:, :20], vector_blocks, radius, 2.1
        )
        return set(zip(*pairs[:2]))

    assert find_candidates(blocks) >= set(
        zip(*np.nonzero(distances < 0.9 * radius[:, None]))
    )
    # Perturb only the first block of the first query. The vector stays within the search radius,
    # but its partial distance in that block is large enough for it to be pruned.
    perturbed = blocks[:, :1].copy()
    perturbed[0, 0, 0] += math.sqrt(0.9 * radius[0])
    assert (0, 0) not in find_candidates(perturbed)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1e200]),
        (2, [0.0, 1e200]),
        (3, [1e-200]),
        (4, [-2.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, "vector list shard rank hash")
    neighbours = collect_neighbours(search(build_index(vectors_df), vectors_df))
    assert list(neighbours) == [1, 2, 3, 4]
    assert neighbours[1] == [(3, 1.0), (2, 0.0), (4, -1.0)]
    assert neighbours[2] == [(1, 0.0), (3, 0.0), (4, 0.0)]


def test_float_vectors_are_stored_as_floats_and_scored_in_double_precision(spark):
    matrix = make_clustered_vectors(300, 24).astype(np.float32).astype(np.float64)
    doubles_df = table(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    floats_df = doubles_df.selectExpr(
        "vec_id", "CAST(embedding AS array<float>) AS embedding"
    )
    index = build_index(floats_df.union(floats_df), max_k=5)
    assert dict(index.entries.dtypes)["vector"] == "array<float>"
    assert index.list_offsets[-1] == len(matrix)
    for queries_df in (floats_df, doubles_df):
        neighbours = collect_neighbours(
            search(index, queries_df, probes=len(index.list_offsets))
        )
        assert compute_recall(neighbours, matrix) >= 0.99


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    queries_df = table(spark, [(0, [1.0])], VECTOR_SCHEMA)
    index = build_index(table(spark, rows, VECTOR_SCHEMA))
    assert (
        collect_rows(search(index, queries_df))
        == collect_rows(search(index, queries_df.limit(0)))
        == []
    )
