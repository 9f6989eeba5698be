"""Tests that streaming results are unaffected by out-of-order batches, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimlake.duckdb_sql import load_sql_statements
from claimlake.feeds import (
    CLAIM_FEEDS,
    DEFAULT_RULES,
    FACILITY_FEEDS,
    FEEDS,
    PAID_FEEDS,
)
from claimlake.plans.bronze import BronzeTable, drop_duplicate_rows, load_feed
from claimlake.plans.silver import enrich_patients
from claimlake.runtime import unique_name
from claimlake.sources.loads import LoadLog
from claimlake.streaming import claims, files, patients, prescriptions, queries
from claimlake.streaming.runner import read_table_streams
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, run_sql

LANDING_FILES = made_up.landing_files()


def delete_last_commits(target):
    """Simulate each stream crashing after writing a batch but before committing its checkpoint."""
    for commits_dir in target.glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends a file to each source table and returns them as streams."""

    def append_files(tables):
        for name, table in tables.items():
            table_dir = tmp_path / "source" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, table_dir / "_arriving")
            (table_dir / "_arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
        return read_table_streams(spark, str(tmp_path / "source"), tables)

    return append_files


@pytest.fixture
def check_in_waves(arrive, dirty_dir, tmp_path):
    """Return a helper that checks a streaming job against its reference SQL.

    The job runs on three batches of random rows, one of which is replayed.
    """

    def run_and_compare(query_name, feeds, job):
        target = tmp_path / "target"
        for batch_index in range(3):
            rows = {
                feed: made_up.make_dirty_rows(feed)[batch_index::3] for feed in feeds
            }
            streams = arrive(
                {feed: made_up.make_bronze_table(feed, rows[feed]) for feed in feeds}
            )
            result = job(streams, str(target))
            if batch_index == 1:
                delete_last_commits(target)
        expected = run_sql(dirty_dir, load_sql_statements(queries)[query_name])
        assert_same_rows(result.select(*expected[0]), expected)
        return target

    return run_and_compare


def test_claims_report_matches_sql_and_writes_unified_claims(
    spark, dirty, check_in_waves
):
    target = check_in_waves(
        "stream_claims_report", CLAIM_FEEDS, claims.maintain_claims_report
    )
    unified = LoadLog(spark, str(target / "claims_unified")).read()
    assert unified.count() == sum(dirty[feed].count() for feed in CLAIM_FEEDS)
    assert (
        target / "claims_unified/load_id=2/claim_year=2009/claim_type=carrier"
    ).is_dir()


def test_high_cost_alerts_match_sql(dirty, check_in_waves):
    check_in_waves(
        "stream_high_cost_alerts",
        FACILITY_FEEDS,
        lambda streams, target: claims.emit_high_cost_alerts(
            streams, dirty["beneficiary"], target
        ),
    )


def test_fills_are_deduplicated_across_batches(check_in_waves):
    check_in_waves(
        "stream_dedup_prescriptions",
        ["prescription"],
        lambda streams, target: prescriptions.pass_on_once(
            streams["prescription"], target
        ),
    )


def test_drug_spend_windows_and_quarantined_fills_match_sql(
    spark, dirty_dir, check_in_waves
):
    target = check_in_waves(
        "stream_drug_spend_windows",
        ["prescription"],
        lambda streams, target: prescriptions.monitor_drug_spend(
            streams["prescription"], target
        ),
    )
    quarantine_sql = load_sql_statements(queries, "side_tables")["fills_set_aside"]
    quarantined = LoadLog(spark, str(target / "set_aside")).read()
    assert_same_rows(
        quarantined.select("pde_id", "reason"), run_sql(dirty_dir, quarantine_sql)
    )


def test_spend_threshold_crossings_match_sql(check_in_waves):
    check_in_waves(
        "stream_patient_spend_threshold", PAID_FEEDS, patients.track_spend_threshold
    )


def test_late_arriving_refund_retracts_threshold_crossing(arrive, tmp_path):
    def process_claim(load_date, amount):
        claim = dict(desynpuf_id="P1", clm_from_dt="20090101", clm_pmt_amt=amount)
        row = made_up.make_bronze_row("inpatient", load_date, **claim)
        table = made_up.make_bronze_table("inpatient", [row])
        return patients.track_spend_threshold(
            arrive({"inpatient": table}), str(tmp_path / "out")
        )

    assert process_claim("2009-03-05", "10000.01").count() == 1
    assert process_claim("2009-02-05", "-0.01").count() == 0


def test_long_running_query_processes_rows_as_they_arrive(spark, arrive, tmp_path):
    def make_fill_batch(pde_id):
        row = made_up.make_bronze_row("prescription", pde_id=pde_id)
        return {"prescription": made_up.make_bronze_table("prescription", [row])}

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (target / "progress" / "fills" / "commits" / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    target = tmp_path / "target"
    with ThreadPoolExecutor(1) as pool:
        stream = arrive(make_fill_batch("1"))["prescription"]
        future = pool.submit(
            prescriptions.pass_on_once, stream, str(target), every="1 second"
        )
        try:
            wait_for_batch(0)
            arrive(make_fill_batch("2"))
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row.pde_id for row in future.result().collect()) == ["1", "2"]


def test_arriving_files_are_logged_once_and_stored_unchanged(spark, arrive, tmp_path):
    target = tmp_path / "target"
    for batch_index in range(2):
        stream = arrive(
            {"landing_files": pa.Table.from_pylist(LANDING_FILES[batch_index::2])}
        )["landing_files"]
        validation_log = files.validate_arrivals(stream, str(target))
        delete_last_commits(target)
    outcomes = list(brute_force.outcomes(LANDING_FILES))
    assert_same_rows(validation_log, outcomes)
    expected = [
        {**file, "outcome": log_entry["outcome"]}
        for file, log_entry in zip(LANDING_FILES, outcomes, strict=True)
        if log_entry["outcome"] != "ignored"
    ]
    assert_same_rows(
        LoadLog(spark, str(target / "files")).read().select(*expected[0]), expected
    )


def test_each_landing_file_is_ingested_exactly_once(spark, arrivals, tmp_path):
    target = tmp_path / "bronze"
    database = unique_name("bronze")
    for batch in (LANDING_FILES[::2], LANDING_FILES[1::2], []):
        landing_dir = made_up.write_landing_files(tmp_path, batch)
        bronze = files.ingest_landing(
            spark, landing_dir, str(target), database=database, arrivals=arrivals
        )
        delete_last_commits(target)
    for feed in FEEDS:
        assert_same_rows(
            bronze[feed],
            brute_force.iter_bronze_rows(LANDING_FILES, feed, keep_copies=True),
        )
    counts = files.summarize_ingested_files(bronze).filter(
        "endswith(bronze_source_file, '/2008.csv')"
    )
    assert counts.select("row_count", "patient_count").collect() == [(121, 70)]

    registered = spark.table(f"{database}.outpatient")
    deduplicated_rows = brute_force.iter_bronze_rows(LANDING_FILES, "outpatient")
    assert_same_rows(drop_duplicate_rows(registered, "outpatient"), deduplicated_rows)


def test_stream_and_batch_ingest_same_files_and_can_alternate(spark, tmp_path):
    def write_carrier_files(*names):
        contents = {
            f"carrier/{name}": f"DESYNPUF_ID\n{name}\n".encode() for name in names
        }
        return made_up.write_files(tmp_path / "landing", contents)

    def run_batch_load(target):
        load_feed(spark, "carrier", landing_dir, target, database=unique_name("bronze"))

    stream_path = str(tmp_path / "streamed")
    batch_path = str(tmp_path / "loaded")
    rules = {"carrier": DEFAULT_RULES["carrier"]}
    made_up.write_files(tmp_path / "landing", {"carrier/empty.csv": b""})
    for file_names in (["a.csv", "_b.csv"], [".c.csv", "_late/d.csv"], []):
        landing_dir = write_carrier_files(*file_names)
        files.ingest_landing(spark, landing_dir, stream_path, rules=rules)
    run_batch_load(batch_path)
    stream_table = BronzeTable(spark, stream_path, rules["carrier"])
    batch_table = BronzeTable(spark, batch_path, rules["carrier"])
    assert (stream_table.read().count(), stream_table.quarantine.read().count()) == (
        4,
        1,
    )
    assert_same_rows(stream_table.quarantine.read(), batch_table.quarantine.read())
    run_batch_load(stream_path)
    assert_same_rows(stream_table.read(), batch_table.read())
