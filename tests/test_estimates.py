"""Tests that check sketches, audit sampling and PageRank against exact results and error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from claimlake.analytics import billing, queries
from claimlake.analytics.sketches import PERCENTILES
from claimlake.duckdb_sql import load_sql_statements
from tests.brute_force import exact_pagerank
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import make_bronze_df

EXACT_STATEMENTS = load_sql_statements(queries, "exact")


@pytest.fixture(params=["realistic", "dirty"])
def data_dir(request, sample_dir, dirty_dir):
    return (
        dirty_dir
        if request.param == "dirty"
        else str(Path(sample_dir).with_name("sf0.1"))
    )


def test_approx_distinct_patients_within_tolerance(spark, data_dir):
    exact_rows = run_sql(data_dir, EXACT_STATEMENTS["distinct_patients"])
    estimates = {
        row[:2]: row
        for row in queries.approx_distinct_patients(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["feed"], row["period"]]
        assert estimate.row_count == row["row_count"]
        assert estimate.approx_patients == pytest.approx(row["patients"], rel=0.05)


def test_approx_cost_quantiles_within_rank_tolerance(spark, data_dir):
    groups = run_sql(data_dir, EXACT_STATEMENTS["sorted_amounts"])
    estimates = {
        row[:3]: row for row in queries.approx_cost_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for feed, year, amounts in (group.values() for group in groups):
        tolerance = 0.001 * len(amounts) + 1
        for percentile in PERCENTILES:
            row = estimates[feed, year, percentile]
            min_rank = bisect_left(amounts, row.approx_amount) + 1
            max_rank = bisect_right(amounts, row.approx_amount)
            assert row.value_count == len(amounts)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(amounts) * percentile / 100
                <= max_rank + tolerance
            )


def test_approx_frequent_keys_within_tolerance(spark, data_dir):
    estimates = {
        row[:3]: row for row in queries.approx_frequent_keys(spark, data_dir).collect()
    }
    for *key, occurrences, total in map(
        dict.values, run_sql(data_dir, EXACT_STATEMENTS["key_counts"])
    ):
        if row := estimates.pop(tuple(key), None):
            assert occurrences >= 0.008 * total
            assert row.approx_count == pytest.approx(occurrences, abs=0.002 * total)
            assert row.value_count == total
        else:
            assert occurrences < 0.01 * total
    assert not estimates


def test_audit_sample_meets_stratum_quotas_and_is_subset_of_population(spark, data_dir):
    claims = run_sql(data_dir, EXACT_STATEMENTS["audit_population"])
    population = Counter(tuple(claim.values()) for claim in claims)
    strata = Counter(row[:2] for row in population.elements())
    sample = queries.claims_audit_sample(spark, data_dir).collect()

    quotas = {key: min(n, max(30, math.ceil(n / 100))) for key, n in strata.items()}
    assert Counter(row[:2] for row in sample) == quotas
    assert Counter(row[:5] for row in sample) <= population
    assert all(
        row[5:] == (strata[row[:2]], strata[row[:2]] / quotas[row[:2]])
        for row in sample
    )


def test_audit_sample_depends_on_seed_not_query_plan(dirty, request):
    seed_1_rows, seed_2_rows = (
        collect_rows(billing.draw_audit_sample(dirty, seed)) for seed in (1, 2)
    )
    request.getfixturevalue("split_hot_keys")
    repartitioned_tables = {feed: df.repartition(5) for feed, df in dirty.items()}
    assert_same_rows(
        billing.draw_audit_sample(repartitioned_tables, seed=1), seed_1_rows
    )
    assert any(row not in seed_1_rows for row in seed_2_rows)


def test_duplicate_claims_are_sampled_independently(spark):
    rows = [{"clm_id": "copy"}] * 2000 + [{"clm_id": str(i)} for i in range(2000)]
    sample_df = billing.draw_audit_sample(
        {"carrier": make_bronze_df(spark, "carrier", *rows)}, percent=10
    )
    assert sample_df.filter("clm_id = 'copy'").count() == pytest.approx(200, abs=40)


def test_physician_flow_rank_matches_exact_pagerank(spark, data_dir):
    steps = [
        tuple(step.values())
        for step in run_sql(data_dir, EXACT_STATEMENTS["physician_steps"])
    ]
    edges = [
        (source, target) for source, target in steps if source not in (None, target)
    ]
    scores = exact_pagerank(sorted({target for _, target in steps}), Counter(edges))
    out_degree, in_degree = (Counter(nodes) for nodes in zip(*edges))

    actual = queries.physician_flow_rank(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == [
        (npi, in_degree[npi], out_degree[npi]) for npi in scores
    ]
    assert {row.prf_physn_npi: row.score for row in actual} == pytest.approx(
        scores, rel=1e-3
    )
    assert sum(row.score for row in actual) == pytest.approx(1)
