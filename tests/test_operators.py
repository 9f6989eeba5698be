"""Test the generic operators against brute-force results, with and without hot-key splitting."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlake.operators import baskets, dedup, graph
from claimlake.operators.asof import aggregate_as_of
from claimlake.operators.ordered import Scan, add_row_number, scan_in_order
from claimlake.operators.skew import find_hot_keys, lookup_join
from tests.brute_force import exact_pagerank
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(params=["plain", "split"])
def either_plan(request):
    if request.param == "split":
        request.getfixturevalue("split_hot_keys")


def make_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_skewed_rows(num_rows=600):
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, f"k{rng.randint(1, 40)}"]),
            "day": rng.choice([None, *range(30)]),
            "value": rng.choice([0, 0, rng.randint(-50, 50)]),
        }
        for row_id in range(num_rows)
    ]


def group_rows_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)
    return groups


def max_task_row_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_keys_include_null_and_exclude_infrequent_keys(spark, split_hot_keys):
    df = make_df(spark, make_skewed_rows())
    hot_df = df.filter(find_hot_keys(df, ["key"]).is_hot)
    assert {row.key for row in hot_df.collect()} == {"hot", None}


def test_small_table_has_no_hot_keys(spark):
    assert not find_hot_keys(make_df(spark, make_skewed_rows()), ["key"])


def test_lookup_join_spreads_exact_duplicates_across_partitions(
    spark, split_hot_keys, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    duplicates = spark.range(0, 3200, 1, 32).selectExpr(
        "IF(id < 0, 'other', 'hot') AS key"
    )
    joined = lookup_join(
        duplicates, make_df(spark, [{"key": "hot", "found": 1}]), ["key"]
    )
    assert joined.count() == 3200
    assert max_task_row_fraction(joined) < 0.5


def test_lookup_join_is_null_safe(spark, either_plan):
    rows = make_skewed_rows()
    value_by_key = {"hot": 1, None: 2, "k1": 3}
    lookup = make_df(
        spark, [{"key": key, "found": value} for key, value in value_by_key.items()]
    )
    joined = lookup_join(make_df(spark, rows), lookup, ["key"], "left")
    assert_same_rows(
        joined, [{**row, "found": value_by_key.get(row["key"])} for row in rows]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_in_order_matches_sequential_scan_per_group(spark, either_plan, keys):
    rows = make_skewed_rows()
    scan = Scan(
        sums={"running": F.col("value")},
        totals={"total": F.col("value")},
        previous={"before": F.col("day")},
        following={"after": F.col("day")},
    )
    expected = [
        {
            **row,
            "running": sum(other["value"] for other in group[: index + 1]),
            "total": sum(other["value"] for other in group),
            "before": group[index - 1]["day"] if index else None,
            "after": group[index + 1]["day"] if row is not group[-1] else None,
        }
        for group in (group_rows_by_key(rows[::-1]).values() if keys else [rows[::-1]])
        for index, row in enumerate(group)
    ]
    assert_same_rows(
        scan_in_order(make_df(spark, rows), keys, [F.desc("id")], scan), expected
    )


def test_add_row_number_spreads_exact_duplicates_across_partitions(
    spark, split_hot_keys
):
    duplicates = spark.range(0, 3200, 1, 32).selectExpr(
        "IF(id < 0, 1, 0) AS key", "7 AS value"
    )
    numbered = add_row_number(duplicates, ["key"], ["value"], "number")
    assert sorted(row.number for row in numbered.collect()) == list(range(1, 3201))
    assert max_task_row_fraction(numbered) < 0.5


def test_aggregate_as_of_matches_brute_force(spark, either_plan):
    rows = [{"key": row["key"], "day": row["day"]} for row in make_skewed_rows()]
    events = [
        {"key": r["key"], "day": r["day"], "size": r["id"]}
        for r in make_skewed_rows(900)[600:]
    ]

    def get_sizes(row, is_future):
        non_null = (
            event for event in events if None not in (*event.values(), row["day"])
        )
        same_key = (event for event in non_null if event["key"] == row["key"])
        return [
            event["size"]
            for event in same_key
            if (event["day"] > row["day"]) == is_future
        ]

    actual = aggregate_as_of(
        make_df(spark, rows),
        make_df(spark, events),
        "key",
        "day",
        so_far={"past": F.sum("size")},
        later={"coming": F.min("size")},
    )
    expected = [
        dict(
            row,
            past=sum(get_sizes(row, False)) or None,
            coming=min(get_sizes(row, True), default=None),
        )
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_aggregate_as_of_rejects_overlapping_non_key_columns(spark):
    df = make_df(spark, make_skewed_rows(5))
    with pytest.raises(ValueError, match="value"):
        aggregate_as_of(df, df, "key", "day", so_far={"past": F.sum("value")})


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_find_new_rows_with_and_without_broadcast(spark, configure, broadcast_keys):
    configure(dedup.MAX_BROADCAST_KEYS_SETTING, broadcast_keys)
    existing_rows = [
        {"a": "x", "b": None},
        {"a": "y", "b": "1"},
        {"a": None, "b": None},
    ]
    new_rows = [{"a": None, "b": "x"}, {"a": "x", "b": ""}, {"a": "y", "b": "2"}]
    batch = make_df(spark, existing_rows + new_rows)
    assert_same_rows(
        dedup.find_new_rows(batch, make_df(spark, existing_rows), ["a", "b"]), new_rows
    )


def test_connected_components_handles_long_paths_and_hubs(spark, either_plan):
    path = random.Random(2).sample(range(100, 164), 64)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(10, 90)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    actual = graph.connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges])
    )
    expected = {
        **dict.fromkeys(path, 100),
        **dict.fromkeys(range(10, 90), 10),
        1: 1,
        2: 1,
    }
    assert_same_rows(actual, [{"node": n, "component": c} for n, c in expected.items()])


def test_connected_components_converges_in_logarithmic_iterations(spark):
    components = graph.connected_components(
        spark.range(10_000).selectExpr("id", "id + 1")
    )
    assert components.groupBy("component").count().collect() == [(0, 10_001)]


def test_pagerank_converges_with_hubs_sinks_and_closed_cycle(spark, split_hot_keys):
    weights = {(0, leaf): leaf for leaf in range(1, 20)} | {
        (leaf, 0): 1 for leaf in range(1, 15)
    }
    weights |= {(3, 20): 1, (20, 21): 5, (21, 20): 2}
    nodes = list(range(24))
    edges = [
        {"source": a, "target": b, "weight": weight}
        for (a, b), weight in weights.items()
    ]
    scores = graph.pagerank(
        make_df(spark, [{"node": node} for node in nodes]), make_df(spark, edges)
    )
    assert dict(scores.collect()) == pytest.approx(
        exact_pagerank(nodes, weights), rel=1e-3
    )


def make_baskets():
    rng = random.Random(3)
    transactions = [set(rng.sample("abcdefgh", rng.randint(1, 5))) for _ in range(40)]
    return [*transactions, set("abcdefghijkl"), set("abcdefghxyz"), {"z"}]


def make_basket_items_df(spark, transactions):
    rows = [
        {"basket": n, "item": item}
        for n, items in enumerate(transactions)
        for item in items
    ]
    return make_df(spark, rows * 2)


@pytest.mark.parametrize("min_baskets", [1, 8])
def test_frequent_pairs_include_largest_baskets(spark, min_baskets):
    transactions = make_baskets()
    item_counts = Counter(item for items in transactions for item in items)
    pair_counts = Counter(
        pair for items in transactions for pair in combinations(sorted(items), 2)
    )
    expected = [
        {
            "item_a": a,
            "item_b": b,
            "baskets": n,
            "baskets_a": item_counts[a],
            "baskets_b": item_counts[b],
            "lift": n * len(transactions) / (item_counts[a] * item_counts[b]),
        }
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_same_rows(
        baskets.find_frequent_pairs(
            make_basket_items_df(spark, transactions), min_baskets
        ),
        expected,
    )


def test_frequent_itemsets_have_no_size_limit(spark, either_plan):
    transactions = [*make_baskets(), *[set("abcdefg")] * 3]
    subsets = (
        combinations(sorted(items), size)
        for items in transactions
        for size in range(1, 13)
    )
    counts = Counter(subset for group in subsets for subset in group)
    itemsets = collect_rows(
        baskets.find_frequent_itemsets(
            make_basket_items_df(spark, transactions), 2, Fraction(1, 10)
        )
    )
    assert {tuple(row["items"]): row["baskets"] for row in itemsets} == {
        subset: count for subset, count in counts.items() if count >= 5
    }


def test_frequent_itemsets_handle_basket_containing_every_item(spark):
    items = [f"i{item_id}" for item_id in range(3000)]
    transactions = [items, *([item] for item in items * 4), *[items[:2]] * 4]
    itemsets = collect_rows(
        baskets.find_frequent_itemsets(
            make_basket_items_df(spark, transactions), 5, Fraction(0)
        )
    )
    assert Counter(len(row["items"]) for row in itemsets) == {1: 3000, 2: 1}
