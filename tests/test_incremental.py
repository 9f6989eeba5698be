"""Tests that incrementally maintained tables match a full rebuild."""

import random
import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from claimlake.feeds import CLAIM_FEEDS, DEFAULT_RULES, FEEDS, PATIENT, STUDY_END
from claimlake.incremental import layers
from claimlake.incremental.claims import CurrentClaims
from claimlake.incremental.history import PatientHistory
from claimlake.incremental.layers import IncrementalTable, refresh_layers
from claimlake.incremental.prescriptions import (
    LAYOUT,
    compute_monthly_growth,
    refresh_prescriptions,
)
from claimlake.incremental.relink import relink_claims
from claimlake.incremental.summary import PatientSummary
from claimlake.operators.dedup import MAX_BROADCAST_KEYS_SETTING
from claimlake.operators.reshape import union_by_name
from claimlake.plans import gold, silver
from claimlake.plans.layers import LAYOUTS
from claimlake.runtime import (
    ROWS_PER_TASK_SETTING,
    run_in_parallel,
    materialize,
    unique_name,
)
from claimlake.sources import catalog, loads
from claimlake.sources.tables import save, write_table
from tests.brute_force import parse_date, parse_number
from tests.comparing import assert_same_rows, get_parquet_file_stats, collect_rows
from tests.made_up import make_bronze_df, make_bronze_table, make_dirty_rows


def make_random_batches(spark, feeds, num_batches=3):
    """Split the synthetic rows into batches round-robin, ignoring load timestamps."""
    rows = {feed: make_dirty_rows(feed) for feed in feeds}
    return [
        {
            feed: spark.createDataFrame(
                make_bronze_table(feed, rows[feed][n::num_batches])
            )
            for feed in feeds
        }
        for n in range(num_batches)
    ]


def test_history_matches_rebuild_after_late_and_replayed_batches(
    spark, dirty, tmp_path, split_hot_keys
):
    batches = make_random_batches(spark, ["beneficiary"])
    for batch in (*batches, batches[0]):
        PatientHistory(spark, str(tmp_path)).merge(batch["beneficiary"])
    rebuilt_df = silver.patient_versions(
        dirty["beneficiary"].dropna(subset=PATIENT).distinct()
    )
    assert_same_rows(PatientHistory(spark, str(tmp_path)).read(), rebuilt_df)


def test_history_merge_writes_only_batch_patients_and_is_invisible_until_committed(
    spark, dirty, tmp_path
):
    snapshots_df = dirty["beneficiary"]
    history = PatientHistory(spark, str(tmp_path))
    history.merge(snapshots_df.filter("bronze_source_file = 'a.csv'"))
    rows_before = collect_rows(history.read())
    history.merge(snapshots_df.filter(f"{PATIENT} = 'P1'"))
    second_load_path = tmp_path / "changes" / "load_id=1"
    assert {
        row[PATIENT] for row in spark.read.parquet(str(second_load_path)).collect()
    } == {"P1"}

    (second_load_path / "_SUCCESS").unlink()
    assert_same_rows(history.read(), rows_before)


def test_merge_into_multi_load_history_shuffles_once(
    spark, tmp_path, monkeypatch, capsys
):
    def with_explain(action):
        return lambda df, *args: df.explain() or action(df, *args)

    history = PatientHistory(spark, str(tmp_path))
    *earlier_batches, late_batch = (
        make_bronze_df(spark, "beneficiary", {PATIENT: "A", "loaded": f"{year}-01-05"})
        for year in (2008, 2010, 2009)
    )
    for batch in earlier_batches:
        history.merge(batch)
    save_spy = Mock(wraps=with_explain(save))
    monkeypatch.setattr(loads, "save", save_spy)
    monkeypatch.setattr(
        "claimlake.incremental.history.materialize", with_explain(materialize)
    )
    history.merge(late_batch)
    assert re.findall(r"\b(Sort|Exchange)\b", capsys.readouterr().out) == [
        "Sort",
        "Exchange",
    ]
    assert not save_spy.call_args.args[2].regroup
    versions_df = history.read().selectExpr(
        "patient_version", "year(effective_end_date)"
    )
    assert sorted(versions_df.collect()) == [(1, 2009), (2, 2010), (3, 9999)]


def test_replayed_snapshots_with_nulls_do_not_rewrite_patients(spark, tmp_path):
    rows = [{PATIENT: patient} for patient in ("A", "A", "B", "", None)]
    initial_df = make_bronze_df(spark, "beneficiary", *rows)
    updated_df = make_bronze_df(
        spark, "beneficiary", *rows, *[{PATIENT: "B", "sp_chf": ""}] * 2
    )
    history = PatientHistory(spark, str(tmp_path))
    for batch in (initial_df.limit(0), initial_df):
        history.merge(batch)
    stats_before = get_parquet_file_stats(tmp_path)
    for batch in (initial_df, initial_df.limit(0)):
        history.merge(batch)
    assert get_parquet_file_stats(tmp_path) == stats_before

    history.merge(updated_df)
    written_df = spark.read.parquet(f"{tmp_path}/changes/load_id=4")
    assert [row[PATIENT] for row in written_df.collect()] == ["B", "B"]
    rebuilt_df = silver.patient_versions(updated_df.dropna(subset=PATIENT).distinct())
    assert history.read().dtypes == rebuilt_df.dtypes
    assert_same_rows(history.read(), rebuilt_df)


def get_latest_claims():
    for feed in CLAIM_FEEDS:
        sort_columns = (
            "bronze_load_timestamp",
            "bronze_source_file",
            *DEFAULT_RULES[feed].columns,
        )
        rows = sorted(
            make_dirty_rows(feed),
            key=lambda r: [(r[c] is not None, r[c]) for c in sort_columns],
        )
        for key in {(row["clm_id"], row.get("segment")) for row in rows}:
            versions = [
                row for row in rows if (row["clm_id"], row.get("segment")) == key
            ]
            if key[0] is not None:
                yield {
                    "claim_type": feed,
                    "clm_id": key[0],
                    "segment": key[1],
                    PATIENT: versions[-1][PATIENT],
                    "clm_from_dt": parse_date(versions[-1]["clm_from_dt"]),
                    "clm_thru_dt": parse_date(versions[-1]["clm_thru_dt"]),
                    "payment_amount": parse_number(
                        versions[-1].get("clm_pmt_amt", "0")
                    ),
                    "first_loaded": versions[0]["bronze_load_timestamp"],
                    "last_loaded": versions[-1]["bronze_load_timestamp"],
                }


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 2, 1, 0)])
def test_claims_merge_keeps_latest_record_regardless_of_batch_order(
    spark, tmp_path, order
):
    batches = make_random_batches(spark, CLAIM_FEEDS)
    claims = CurrentClaims(spark, str(tmp_path))
    for batch_id in order:
        claims.merge(batch_id, batches[batch_id])
    assert_same_rows(claims.read(), get_latest_claims())
    null_id_count = sum(
        row["clm_id"] is None for feed in CLAIM_FEEDS for row in make_dirty_rows(feed)
    )
    assert claims.quarantine.read().count() == null_id_count


def test_large_batch_merge_keeps_latest_records_and_is_idempotent(
    spark, tmp_path, configure, split_hot_keys
):
    configure(MAX_BROADCAST_KEYS_SETTING, 100)
    configure(ROWS_PER_TASK_SETTING, 100)
    batches = make_random_batches(spark, CLAIM_FEEDS, 2)
    claims = CurrentClaims(spark, str(tmp_path), 2)
    for batch_id in (0, 1):
        claims.merge(batch_id, batches[batch_id])
    stats_before = get_parquet_file_stats(tmp_path)
    claims.merge(0, batches[0])
    assert get_parquet_file_stats(tmp_path) == stats_before
    assert_same_rows(claims.read(), get_latest_claims())


def test_large_batch_merge_shuffles_only_batch_and_updated_claims_once(
    spark, tmp_path, configure, monkeypatch, capsys
):
    def make_batch(load_date, claim_ids):
        rows = ({"clm_id": clm_id, "loaded": load_date} for clm_id in claim_ids)
        return {"carrier": make_bronze_df(spark, "carrier", *rows)}

    def explain_and_save(df, path, layout):
        assert not layout.regroup
        df.explain()
        save(df, path, layout)

    configure(MAX_BROADCAST_KEYS_SETTING, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    claims = CurrentClaims(spark, str(tmp_path))
    claims.merge(0, make_batch("2009-01-05", "1234"))
    monkeypatch.setattr(loads, "save", explain_and_save)
    claims.merge(1, make_batch("2010-01-05", "4567"))
    plan = capsys.readouterr().out
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
    assert len(re.findall(r"\bExchange", plan)) == 1
    updated_df = claims.read().filter("first_loaded < last_loaded")
    assert (claims.read().count(), [row.clm_id for row in updated_df.collect()]) == (
        7,
        ["4"],
    )


def test_empty_batches_are_noops_and_null_id_rows_are_quarantined_unchanged(
    spark, tmp_path
):
    df = make_bronze_df(
        spark, "carrier", {"clm_id": ""}, {"clm_id": ""}, {PATIENT: "A"}, {}, {}
    )
    df = df.selectExpr("*", "'x' AS `sender's no.`")
    null_id_df = df.filter("clm_id IS NULL")
    claims = CurrentClaims(spark, str(tmp_path))
    for batch_id, batch in enumerate((df.limit(0), df, df.limit(0), null_id_df)):
        claims.merge(batch_id, {"carrier": batch})
    assert [row[:3] for row in claims.read().collect()] == [("carrier", "", None)]
    quarantined_df = null_id_df.selectExpr("*", "'carrier' AS claim_type")
    assert_same_rows(
        claims.quarantine.read().drop("load_id"), quarantined_df.union(quarantined_df)
    )


def test_prescription_refresh_is_append_only_and_recovers_from_partial_write(
    spark, dirty, tmp_path
):
    fills_df = dirty["prescription"]
    path = str(tmp_path)
    initial_df, new_df = (
        fills_df.filter(f"year(bronze_load_date) {op} 2010") for op in ("!=", "=")
    )
    before_df = write_table(silver.clean_prescriptions(initial_df), path, LAYOUT)
    initial_stats = get_parquet_file_stats(path)

    refresh_prescriptions(path, new_df)
    for file_path in random.Random(0).sample(
        sorted(get_parquet_file_stats(path).keys() - initial_stats), 3
    ):
        Path(file_path).unlink()
    refresh_prescriptions(path, new_df)
    recovered_stats = get_parquet_file_stats(path)
    after_df = refresh_prescriptions(path, new_df)

    assert_same_rows(after_df, silver.clean_prescriptions(fills_df))
    assert (
        initial_stats.items()
        < recovered_stats.items()
        == get_parquet_file_stats(path).items()
    )
    assert (
        sum(
            row.rows_added
            for row in compute_monthly_growth(before_df, after_df).collect()
        )
        == new_df.count()
    )


def test_summary_matches_rebuild_for_latest_and_as_of_reads(spark, dirty, tmp_path):
    def rebuild_summary(bronze):
        fills_df = silver.clean_prescriptions(bronze["prescription"])
        return gold.patient_summary(
            bronze["beneficiary"], silver.unify_claims(bronze), fills_df
        )

    batches = make_random_batches(spark, FEEDS)
    summary = PatientSummary(spark, str(tmp_path))
    batches[0]["beneficiary"] = batches[0]["beneficiary"].filter(f"{PATIENT} != 'HOT'")
    for batch_id in (0, 1, 1, 2, 0):
        summary.add(batch_id, batches[batch_id])
    assert_same_rows(summary.read(), rebuild_summary(dirty))
    assert_same_rows(summary.read(as_of=0), rebuild_summary(batches[0]))


def test_relinked_fact_table_matches_rebuild(spark, dirty, tmp_path):
    claims_df = silver.unify_claims(dirty)
    snapshots_df = dirty["beneficiary"]
    late_df, existing_df = (
        snapshots_df.filter(f"year(bronze_load_date) {op} 2009") for op in ("=", "!=")
    )
    path = str(tmp_path / "fact")
    stale_df = write_table(
        gold.fact_claims(claims_df, existing_df), path, LAYOUTS["fact_claims"]
    )
    stats_2008 = get_parquet_file_stats(f"{path}/claim_year=2008")

    assert not relink_claims(
        stale_df, path, snapshots_df, late_df, str(tmp_path / "first")
    ).isEmpty()
    relinked_df = spark.read.parquet(path)
    assert_same_rows(relinked_df, gold.fact_claims(claims_df, snapshots_df))
    assert get_parquet_file_stats(f"{path}/claim_year=2008") == stats_2008
    assert relink_claims(
        relinked_df, path, snapshots_df, late_df, str(tmp_path / "second")
    ).isEmpty()

    # A crash while overwriting a year partition can leave that partition empty.
    for file_path in get_parquet_file_stats(f"{path}/claim_year=2010"):
        Path(file_path).unlink()
    relink_claims(
        spark.read.parquet(path), path, snapshots_df, late_df, str(tmp_path / "first")
    )
    assert_same_rows(
        spark.read.parquet(path), gold.fact_claims(claims_df, snapshots_df)
    )


def test_relink_does_not_rewrite_unchanged_year_partitions(spark, tmp_path):
    stays = [
        {PATIENT: "A", "clm_from_dt": "20090601"},
        {PATIENT: "B", "clm_from_dt": "20100601"},
    ]
    claims_df = silver.unify_claims(
        {"inpatient": make_bronze_df(spark, "inpatient", *stays)}
    )
    late_df = make_bronze_df(spark, "beneficiary", {PATIENT: "A"})
    path = str(tmp_path / "fact")
    stale_df = write_table(
        gold.fact_claims(claims_df, late_df.limit(0)), path, LAYOUTS["fact_claims"]
    )
    stats_2010 = get_parquet_file_stats(f"{path}/claim_year=2010")
    assert (
        relink_claims(
            stale_df, path, late_df, late_df, str(tmp_path / "staging")
        ).count()
        == 1
    )
    assert get_parquet_file_stats(f"{path}/claim_year=2010") == stats_2010


def test_prescription_refresh_appends_remaining_rows_of_partially_loaded_file(
    spark, tmp_path
):
    fills_df = make_bronze_df(
        spark, "prescription", *({"pde_id": pde_id} for pde_id in "12345")
    )
    write_table(
        silver.clean_prescriptions(fills_df.filter("pde_id <= '3'")),
        str(tmp_path),
        LAYOUT,
    )
    assert (
        refresh_prescriptions(str(tmp_path), fills_df.filter("pde_id > '3'")).count()
        == 5
    )


def test_history_merge_reads_only_affected_buckets(spark, dirty, tmp_path):
    history = PatientHistory(spark, str(tmp_path))
    history.merge(dirty["beneficiary"])
    stored_df = spark.read.parquet(f"{tmp_path}/changes")
    bucket = stored_df.filter(f"{PATIENT} = 'P1'").first().bucket_of_16
    other_bucket_files = [
        path
        for path in get_parquet_file_stats(tmp_path / "changes")
        if f"_16={bucket}/" not in path
    ]
    for path in other_bucket_files:
        Path(path).write_text("corrupted on purpose, so that reading it would fail")
    history.merge(make_bronze_df(spark, "beneficiary", {PATIENT: "P1"}))
    assert (
        other_bucket_files
        and spark.read.parquet(f"{tmp_path}/changes/load_id=1").count() > 1
    )


@pytest.mark.parametrize("by_load_id", [False, True])
def test_refreshed_layers_match_rebuild_after_late_loads_and_failed_run(
    spark, dirty, tmp_path, monkeypatch, by_load_id
):
    database = unique_name("claims")
    lake_path = f"{tmp_path}/lake"
    catalog.create_database(spark, database)
    dirty = {
        feed: df.selectExpr("*", "'x' AS `sender's no.`") for feed, df in dirty.items()
    }

    def append_to_bronze(years):
        def append_feed(feed):
            df = dirty[feed].filter(f"year(bronze_load_date) IN ({years})")
            df = (
                df.selectExpr("*", "year(bronze_load_date) AS load_id")
                if by_load_id
                else df
            )
            save(df, f"{tmp_path}/{feed}", mode="append")
            catalog.register_table(
                spark, database, feed, f"{tmp_path}/{feed}", df.schema
            )

        run_in_parallel(spark, append_feed, FEEDS)

    def refresh():
        return refresh_layers(
            spark, database, lake_path, name=database, as_of=STUDY_END
        )

    def fail_on_fact_claims(table, *args, write=IncrementalTable.write):
        return 1 / 0 if table.name == "fact_claims" else write(table, *args)

    append_to_bronze("2008, 2010")
    refresh()
    initial_stats = get_parquet_file_stats(lake_path)
    append_to_bronze("2009")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IncrementalTable, "write", fail_on_fact_claims)
        refresh()
    append_to_bronze("2011")
    refresh()
    final_stats = get_parquet_file_stats(lake_path)
    refreshed = refresh()
    assert (
        initial_stats.items()
        < final_stats.items()
        == get_parquet_file_stats(lake_path).items()
    )
    assert any("load_id=0" in file for file in refreshed["fact_claims"].inputFiles())

    silver_tables = silver.write_silver(
        spark, dirty, f"{tmp_path}/silver", as_of=STUDY_END
    ).tables
    rebuilt = {
        **silver_tables,
        **gold.write_gold(spark, silver_tables, f"{tmp_path}/gold"),
    }

    def assert_matches_rebuild(table):
        registered_df = spark.table(
            f"{database}_{'silver' if table in silver_tables else 'gold'}.{table}"
        )
        assert refreshed[table].dtypes == rebuilt[table].dtypes
        assert_same_rows(refreshed[table], rebuilt[table])
        assert_same_rows(registered_df.to(rebuilt[table].schema), rebuilt[table])

    assert len(run_in_parallel(spark, assert_matches_rebuild, refreshed)) == 11


@pytest.fixture
def refresh_with(spark, tmp_path):
    """Return a function that appends rows to each feed's bronze table and refreshes the layers."""
    database = unique_name("claims")
    catalog.create_database(spark, database)

    def append_and_refresh(**dfs_by_feed):
        for feed, df in dfs_by_feed.items():
            save(df, f"{tmp_path}/{feed}", mode="append")
            catalog.register_table(
                spark, database, feed, f"{tmp_path}/{feed}", df.schema
            )
        return refresh_layers(
            spark, database, f"{tmp_path}/lake", name=database, as_of=STUDY_END
        )

    return append_and_refresh


def test_refresh_pushes_down_load_date_filter_and_diffs_history_once(
    spark, refresh_with, configure, monkeypatch, capsys
):
    def make_batch(feed, load_date, **values):
        rows = (
            {PATIENT: patient, "loaded": load_date, **values}
            for patient in ("A", "A", "", None)
        )
        return make_bronze_df(spark, feed, *rows)

    def capture_and_write(table, refresh, changes, write=IncrementalTable.write):
        changes_by_table[table.name] = changes
        write(table, refresh, changes)

    def get_query_plan(table):
        changes_by_table[table].explain()
        return capsys.readouterr().out

    configure("spark.sql.maxMetadataStringLength", 2000)
    existing_df, late_df = (
        make_batch("beneficiary", day) for day in ("2009-03-05", "2009-01-05")
    )
    fill_dfs = [
        make_batch("prescription", day, srvc_dt="20090601")
        for day in ("2009-07-05", "2009-08-05")
    ]
    refresh_with(beneficiary=existing_df, prescription=fill_dfs[0])
    changes_by_table = {}
    new_snapshots_spy = Mock(wraps=layers._new_snapshots)
    monkeypatch.setattr(IncrementalTable, "write", capture_and_write)
    monkeypatch.setattr(layers, "_new_snapshots", new_snapshots_spy)
    # Rows from the same load can have different load dates.
    load_dates_expr = "explode(array(bronze_load_date, bronze_load_date + 1, NULL))"
    fill_dfs[1] = fill_dfs[1].withColumn("bronze_load_date", F.expr(load_dates_expr))
    tables = refresh_with(beneficiary=late_df, prescription=fill_dfs[1])

    rebuilt_df = gold.fact_prescriptions(
        silver.clean_prescriptions(union_by_name(fill_dfs)), existing_df.union(late_df)
    )
    assert_same_rows(tables["fact_prescriptions"], rebuilt_df)
    assert tables["fact_claims"].isEmpty()
    assert new_snapshots_spy.call_count == 1
    assert "GreaterThanOrEqual(bronze_load_date,2009-08-05)" in get_query_plan(
        "prescriptions_clean"
    )
    assert "beneficiary_clean" not in get_query_plan("fact_prescriptions")


def test_interrupted_refresh_resumes_from_bookmark_without_dates_or_sizes(
    spark, refresh_with, tmp_path
):
    claims_df = make_bronze_df(spark, "carrier", {"clm_id": "1"}, {"clm_id": "1"}, {})
    bookmark_df = claims_df.selectExpr(
        "'carrier' AS feed", "unix_micros(bronze_load_timestamp) AS load"
    )
    loads.LoadLog(spark, f"{tmp_path}/lake/bookmarks/taken").add(
        0, bookmark_df.distinct()
    )
    assert refresh_with(carrier=claims_df)["fact_claims"].count() == 3
