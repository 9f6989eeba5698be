"""Frequent pair and itemset mining over non-null ``basket`` and ``item`` columns.

Two optimizations limit the work without changing the result. First, infrequent items are pruned
before each basket's items are collected. Second, the largest baskets, such as those of catch-all
IDs, are never expanded into itemsets. As long as fewer baskets are skipped than the minimum
support count, every frequent itemset also occurs in another basket and is found there. A per-item
bitmask then gives the number of skipped baskets that also contain it.

Any remaining large basket is collected in bounded-size chunks and expanded across multiple tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.dedup import prefilter_by_key_hash
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import lookup_join
from claimlake.runtime import materialize, materialize_as_table, get_shuffle_partitions

_MASK_BITS = 63
_ITEMS_PER_CHUNK = 128


@dataclass(frozen=True)
class _PreparedBaskets:
    """Baskets preprocessed for support counting.

    Attributes:
        total: Total number of baskets.
        needed: Minimum support count: the number of baskets a frequent itemset must occur in.
        items: Each frequent ``item``, its support count (``baskets``), and a bitmask (``mask``) of
            the skipped baskets that contain it.
        singles: The frequent 1-itemsets (``items``) of each non-skipped ``basket``, with their
            ``mask`` and the basket's chunk count (``pieces``).
        contents: One row per chunk of those baskets, with its items and their masks in ``held``.
        in_pieces: Whether any basket is split into multiple chunks.
    """

    total: int
    needed: int
    items: DataFrame
    singles: DataFrame
    contents: DataFrame
    in_pieces: bool

    def extend(self, itemsets_df: DataFrame) -> DataFrame:
        """Extend each itemset with each item in its basket that sorts after its last item."""
        contents_df = self.contents
        join_keys = ["basket", "pieces"]
        if self.in_pieces:
            join_keys.append("lane")
            contents_df = contents_df.selectExpr(
                "*", "explode(sequence(0, pieces - 1)) AS lane"
            )
            salted_df = itemsets_df.selectExpr("*", "pmod(hash(items), pieces) AS lane")
            itemsets_df = salted_df.repartition(
                get_shuffle_partitions(salted_df.sparkSession), *join_keys
            )
        next_item_expr = (
            "explode(filter(held, one -> one.item > element_at(items, -1))) AS next"
        )
        exploded_df = itemsets_df.join(
            contents_df.hint("shuffle_hash"), join_keys
        ).selectExpr("*", next_item_expr)
        items_expr = "concat(items, array(next.item)) AS items"
        return exploded_df.selectExpr(
            "basket", "pieces", items_expr, "mask & next.mask AS mask"
        )


def find_frequent_pairs(basket_items_df: DataFrame, min_baskets: int) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` baskets, with their ``lift``.

    Returns ``item_a`` and ``item_b`` in sorted order, the pair's support count (``baskets``), and
    each item's support count (``baskets_a`` and ``baskets_b``).
    """
    baskets = _prepare_baskets(basket_items_df, min_baskets, Fraction(0))
    pairs_df = (
        baskets.extend(baskets.singles)
        .groupBy(F.expr("items[0] AS item_a"), F.expr("items[1] AS item_b"), "mask")
        .agg(F.expr("count(*) + bit_count(mask) AS baskets"))
        .filter(f"baskets >= {baskets.needed}")
    )
    for suffix in "ab":
        item_stats_df = baskets.items.toDF(
            *(f"{name}_{suffix}" for name in baskets.items.columns)
        )
        pairs_df = pairs_df.join(item_stats_df, f"item_{suffix}")
    return pairs_df.selectExpr(
        "item_a",
        "item_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        f"baskets * {baskets.total}D / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_itemsets(
    basket_items_df: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find itemsets of any size that meet both the ``min_baskets`` and ``min_support`` thresholds.

    Returns the sorted ``items``, the number of ``baskets`` that contain them, and their ``support``
    as a fraction of all baskets.

    The search is level-wise, as in Apriori: each pass extends only the frequent itemsets by one
    item. Spark's FP-growth is unsuitable here because a single basket with thousands of items
    causes a stack overflow on the executor.
    """
    baskets = _prepare_baskets(basket_items_df, min_baskets, min_support)
    levels = [baskets.items.selectExpr("array(item) AS items", "baskets")]
    frontier_df = baskets.singles
    while not frontier_df.isEmpty():
        candidates_df = baskets.extend(frontier_df)
        counts_df = candidates_df.groupBy("items", "mask").agg(
            F.expr("count(*) + bit_count(mask) AS baskets")
        )
        levels.append(
            materialize(counts_df.filter(f"baskets >= {baskets.needed}").drop("mask"))
        )
        frontier_df = materialize_as_table(
            prefilter_by_key_hash(candidates_df, levels[-1], ["items"])
        )
    return union_by_name(levels).selectExpr(
        "*", f"baskets / {baskets.total} AS support"
    )


def _prepare_baskets(
    basket_items_df: DataFrame, min_baskets: int, min_support: Fraction
) -> _PreparedBaskets:
    basket_items_df = materialize(basket_items_df.select("basket", "item").distinct())
    basket_sizes_df = basket_items_df.groupBy("basket").count()
    num_baskets = basket_sizes_df.count()
    min_count = max(min_baskets, math.ceil(min_support * num_baskets), 1)
    num_skipped = min(min_count - 1, _MASK_BITS)
    largest_baskets = basket_sizes_df.orderBy(F.desc("count")).take(num_skipped + 1)
    mask_position = F.array_position(
        F.lit([row.basket for row in largest_baskets[:num_skipped]]), F.col("basket")
    )
    indexed_df = basket_items_df.withColumn("place", mask_position)
    frequent_items_df = materialize(
        indexed_df.groupBy("item")
        .agg(
            F.expr("count(*) AS baskets"),
            F.expr("bit_or(IF(place > 0, shiftleft(1L, int(place) - 1), 0L)) AS mask"),
        )
        .filter(f"baskets >= {min_count}")
    )
    pruned_df = lookup_join(indexed_df.filter("place = 0"), frequent_items_df, ["item"])
    is_chunked = any(
        row["count"] > _ITEMS_PER_CHUNK for row in largest_baskets[num_skipped:]
    )
    if is_chunked:
        pruned_df = lookup_join(pruned_df, basket_sizes_df, ["basket"])
    num_chunks_expr = f"int(ceil(count / {_ITEMS_PER_CHUNK}))" if is_chunked else "1"
    singletons_df = materialize_as_table(
        pruned_df.selectExpr(
            "basket", f"{num_chunks_expr} AS pieces", "array(item) AS items", "mask"
        )
    )
    by_chunk = singletons_df.groupBy(
        "basket", "pieces", F.expr("pmod(hash(items), pieces) AS piece")
    )
    contents_df = by_chunk.agg(
        F.expr("collect_list(struct(items[0] AS item, mask)) AS held")
    )
    return _PreparedBaskets(
        num_baskets,
        min_count,
        frequent_items_df,
        singletons_df,
        materialize_as_table(contents_df),
        is_chunked,
    )
