"""Connected components and PageRank as iterative joins, checkpointed to shared storage."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.skew import HotKeys, find_hot_keys, lookup_join
from claimlake.runtime import materialize, materialize_as_table, get_shuffle_partitions

_STEPS_PER_CHECKPOINT = 5
_EDGES_PER_TASK = 2_000


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    ``links_df`` is a two-column edge list, treated as undirected. This implements the alternating
    large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): edges are rewired toward smaller nodes until each component is a star. Long
    paths converge in a logarithmic number of iterations.
    """
    ordered_df = links_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges_df = materialize(ordered_df.filter("high != low").distinct())
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, high, true, low, false) AS (node, is_high)"
        )
        convergence_df = endpoints_df.groupBy("node").agg(
            F.expr("any(is_high) AND count(*) > 1 AS moves")
        )
        if convergence_df.filter("moves").isEmpty():
            break
        hot_keys = find_hot_keys(endpoints_df, ["node"])
        edges_df = materialize_as_table(
            _small_star(_large_star(edges_df, hot_keys), hot_keys)
        )
    roots_df = edges_df.select("low").distinct().select("low", "low")
    return edges_df.union(roots_df).toDF("node", "component")


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Scores sum to 1.

    The teleport probability and the scores of dangling nodes (those without outgoing edges) are
    distributed uniformly over all nodes.

    Args:
        nodes_df: One row per non-null ``node``.
        edges_df: Edges with ``source``, ``target`` and a positive ``weight``.
        damping: Probability of following an edge rather than teleporting.
        tolerance: Maximum relative error of any single score.
    """
    hot_keys = find_hot_keys(edges_df, ["source"])
    transitions_df = materialize(
        hot_keys.spread(_build_transitions(nodes_df, edges_df, hot_keys))
    )
    num_partitions = get_shuffle_partitions(nodes_df.sparkSession)
    if hot_keys or transitions_df.count() >= num_partitions * _EDGES_PER_TASK:
        # Partition the edges by source once, so that each iteration only shuffles the scores.
        # Small graphs run faster with the few partitions that Spark chooses.
        transitions_df = transitions_df.repartition(
            num_partitions, *hot_keys.salted_keys
        ).cache()
    try:
        return _iterate_until_converged(transitions_df, hot_keys, damping, tolerance)
    finally:
        transitions_df.unpersist()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.expr("min(low) AS smallest"))


def _large_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = lookup_join(
        edges_df, min_neighbours_df, ["low"], "left", replace(hot_keys, keys=("low",))
    )
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high_hot_keys = replace(hot_keys, keys=("high",))
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df), ["high"], hot=high_hot_keys
    )
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _build_transitions(
    nodes_df: DataFrame, edges_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each edge's transition probability (``share``), plus a zero-weight self-loop per node.

    The self-loop (``is_anchor``) keeps nodes without incoming edges from dropping out of the
    iteration, and carries each node's previous score.
    """
    out_weights_df = edges_df.groupBy("source").agg(F.expr("sum(weight) AS outflow"))
    normalized_df = lookup_join(
        edges_df, out_weights_df, ["source"], hot=hot_keys
    ).selectExpr(
        "source",
        "target",
        "weight / outflow AS share",
        "false AS is_anchor",
        "false AS is_sink",
    )
    self_loops_df = nodes_df.selectExpr("node AS source").join(
        out_weights_df, "source", "left"
    )
    return normalized_df.union(
        self_loops_df.selectExpr("source", "source", "0D", "true", "outflow IS NULL")
    )


def _iterate_until_converged(
    transitions_df: DataFrame, hot_keys: HotKeys, damping: float, tolerance: float
) -> DataFrame:
    scores_df = transitions_df.filter("is_anchor").selectExpr("source", "1D AS score")
    num_nodes = scores_df.count()
    # Scores are scaled so that each node's teleport term is 1 - damping. If no score then changes
    # by more than e * (teleport + score / walk_length_bound), each is within 2e of its limit up to
    # a common factor, and within 4e after normalization. walk_length_bound is an upper bound on
    # the mean length of the random walks that end at any one node.
    walk_length_bound = math.log(num_nodes + 1) / -math.log(damping) + 2 / (1 - damping)
    max_delta_expr = f"max(abs(score - before) / ({1 - damping!r}D + score / {walk_length_bound!r}D))"
    while num_nodes:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores_df = _pagerank_step(transitions_df, scores_df, hot_keys, damping)
        scores_df = materialize(scores_df)
        total_mass, dangling_mass, max_delta = scores_df.selectExpr(
            "sum(score)", "sum(IF(is_sink, score, 0))", max_delta_expr
        ).first()
        if max_delta <= tolerance / 5:
            scores_df = scores_df.withColumn("score", F.col("score") / total_mass)
            break
        # Rescale to compensate for the mass lost at dangling nodes, which power iteration alone
        # corrects only slowly.
        scale = (
            (1 - damping)
            * num_nodes
            / ((1 - damping) * total_mass + damping * dangling_mass)
        )
        scores_df = scores_df.withColumn("score", F.col("score") * scale)
    return scores_df.selectExpr("source AS node", "score")


def _pagerank_step(
    transitions_df: DataFrame, scores_df: DataFrame, hot_keys: HotKeys, damping: float
) -> DataFrame:
    source_scores_df = hot_keys.replicate(scores_df.select("source", "score")).hint(
        "shuffle_hash"
    )
    return (
        transitions_df.join(source_scores_df, hot_keys.salted_keys)
        .groupBy(F.expr("target AS source"))
        .agg(
            F.expr(f"{1 - damping!r}D + {damping!r}D * sum(score * share) AS score"),
            F.expr("max(IF(is_anchor, score, NULL)) AS before"),
            F.expr("any(is_sink) AS is_sink"),
        )
    )
