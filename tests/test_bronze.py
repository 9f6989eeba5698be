"""Tests for loading landing files into bronze and auditing the bronze tables."""

from collections import Counter

import pytest

from claimlake.feeds import CLAIM_FEEDS, DEFAULT_RULES, FEEDS
from claimlake.plans import audit, bronze, evolution, validation
from claimlake.runtime import unique_name
from claimlake.sources import landing
from claimlake.sources.tables import read_table
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, get_parquet_file_stats

LANDING_FILES = made_up.landing_files()


@pytest.fixture
def load(spark, tmp_path, arrivals):
    """Return a function that writes landing files and loads a feed, reusing the same tables."""
    database = unique_name("bronze")

    def write_and_load(feed, files):
        landing_path = made_up.write_landing_files(tmp_path, files)
        bronze_path = str(tmp_path / "bronze")
        bronze.load_feed(
            spark, feed, landing_path, bronze_path, database=database, arrivals=arrivals
        )
        return spark.table(f"{database}.{feed}").drop("load_id")

    return write_and_load


@pytest.mark.parametrize("feed", ["outpatient", "beneficiary", "carrier"])
def test_load_matches_brute_force(load, configure, feed):
    configure(landing.BLOCK_BYTES_SETTING, 1000)
    assert_same_rows(
        load(feed, LANDING_FILES), brute_force.iter_bronze_rows(LANDING_FILES, feed)
    )


def test_packed_file_load_matches_brute_force(spark, dirty_dir, tmp_path):
    table = bronze.BronzeTable(spark, str(tmp_path), DEFAULT_RULES["outpatient"])
    table.load(
        landing.load_packed_landing_files(read_table(spark, dirty_dir, "landing_files"))
    )
    assert_same_rows(
        table.read(), brute_force.iter_bronze_rows(LANDING_FILES, "outpatient")
    )


def test_incremental_load_appends_only_new_data(load, tmp_path):
    load(
        "outpatient", [file for file in LANDING_FILES if file["landed_at"].year < 2010]
    )
    first_load_stats = get_parquet_file_stats(tmp_path / "bronze")
    assert_same_rows(
        load("outpatient", LANDING_FILES),
        brute_force.iter_bronze_rows(LANDING_FILES, "outpatient"),
    )
    second_load_stats = get_parquet_file_stats(tmp_path / "bronze")
    assert first_load_stats.items() < second_load_stats.items()

    load("outpatient", LANDING_FILES)
    assert get_parquet_file_stats(tmp_path / "bronze") == second_load_stats


def test_next_load_recovers_from_interrupted_load(load, tmp_path):
    load(
        "outpatient", [file for file in LANDING_FILES if file["landed_at"].year < 2010]
    )
    (tmp_path / "bronze" / "outpatient" / "load_id=0" / "_SUCCESS").unlink()
    assert_same_rows(
        load("outpatient", LANDING_FILES),
        brute_force.iter_bronze_rows(LANDING_FILES, "outpatient"),
    )


def test_rejected_lines_and_files_are_quarantined_with_reason(spark, load, tmp_path):
    load("outpatient", LANDING_FILES)
    table = bronze.BronzeTable(
        spark, str(tmp_path / "bronze"), DEFAULT_RULES["outpatient"]
    )
    rejected_rows = table.quarantine.read().collect()
    assert Counter(
        (row.file_path.rpartition("/")[2], row.reason) for row in rejected_rows
    ) == {
        ("empty.csv", "unreadable_header"): 1,
        ("utf16.csv", "unreadable_header"): 1,
        ("only a line end.csv", "no_patient_id_column"): 1,
        ("semicolons.csv", "no_patient_id_column"): 1,
        ("latin1.csv", "bad_utf8"): 12,
        ("late faults.csv", "bad_utf8"): 2,
        ("quotes.csv", "bad_quoting"): 2,
        ("ragged.csv", "wrong_field_count"): 2,
    }
    assert b"\xff" in [row.line for row in rejected_rows]


def test_deduplication_is_idempotent(spark, dirty, tmp_path):
    bronze.deduplicate_tables(dirty, str(tmp_path / "once"))
    deduped_tables = {
        feed: spark.read.parquet(str(tmp_path / "once" / feed)) for feed in FEEDS
    }
    assert all(deduped_tables[feed].dtypes == dirty[feed].dtypes for feed in FEEDS)
    rerun_report_df = bronze.deduplicate_tables(deduped_tables, str(tmp_path / "twice"))
    assert rerun_report_df.filter("rows_dropped > 0").isEmpty()


def test_every_claim_is_either_accepted_or_quarantined(dirty, tmp_path):
    audited_df = audit.quarantine_claims(dirty, str(tmp_path))
    for feed in CLAIM_FEEDS:
        stored_df = audited_df.filter(f"claim_type = '{feed}'").select(
            *dirty[feed].columns
        )
        assert_same_rows(stored_df, dirty[feed])
    outcomes_df = audited_df.selectExpr("outcome", "reasons = ''").distinct()
    assert dict(outcomes_df.collect()) == {"accepted": True, "quarantined": False}


def test_missing_file_does_not_block_load_and_is_retried(spark, tmp_path):
    contents = {
        f"carrier/{name}.csv": made_up.make_csv_file("carrier", tag=name)
        for name in "ab"
    }
    landing_path = made_up.write_files(tmp_path / "landing", contents)
    files_df = landing.list_landing_files(spark, landing_path)
    (tmp_path / "landing/carrier/b.csv").unlink()
    reports_df = (
        validation.file_reports(files_df)
        .orderBy("file_path")
        .select("errors", "small_file")
    )
    assert reports_df.collect() == [([], False), (["The file cannot be opened"], None)]

    table = bronze.BronzeTable(
        spark, str(tmp_path / "bronze"), DEFAULT_RULES["carrier"]
    )
    table.load(files_df)
    table.load(files_df)
    assert table.read().count() == 120
    assert table.quarantine.read().select("reason").collect() == [("cannot_open",)] * 2
    made_up.write_files(tmp_path / "landing", contents)
    table.load(files_df)
    assert table.read().count() == 240


@pytest.mark.parametrize(
    ("feed", "keep_copies"), [("carrier", True), ("beneficiary", False)]
)
def test_redelivered_file_with_same_name_appends_only_new_rows(
    spark, tmp_path, feed, keep_copies
):
    table = bronze.BronzeTable(spark, str(tmp_path / "bronze"), DEFAULT_RULES[feed])
    for content in (b"PATIENT\nP1\n", b"DESYNPUF_ID\nP1\n", b"DESYNPUF_ID\nP1\nP2\n"):
        landing_path = made_up.write_files(
            tmp_path / "landing", {f"{feed}/a.csv": content}
        )
        table.load(landing.list_landing_files(spark, landing_path), keep_copies)
    assert sorted(row.desynpuf_id for row in table.read().collect()) == ["P1", "P2"]


def test_load_opens_each_file_once_and_warns_about_dropped_columns(
    spark, load, monkeypatch, caplog
):
    open_count = spark.sparkContext.accumulator(0)
    open_content = landing.open_content
    monkeypatch.setattr(
        landing, "open_content", lambda file: open_count.add(1) or open_content(file)
    )
    load("outpatient", LANDING_FILES)
    assert open_count.value == sum(
        file.feed == "outpatient" for file in brute_force.parse_csv_files(LANDING_FILES)
    )
    assert "are discarded: ['n', 'éxtra']" in caplog.text


def test_schema_evolution_propagates_new_columns_to_silver(spark, tmp_path):
    def write_and_load(file_name, content):
        landing_path = made_up.write_files(
            tmp_path / "landing", {f"inpatient/{file_name}": content}
        )
        rules = {"inpatient": DEFAULT_RULES["inpatient"]}
        return evolution.load_evolving_feeds(
            spark, landing_path, f"{tmp_path}/lake", rules, name=lake_name
        )

    lake_name = unique_name("lake")
    write_and_load("1.csv", b"DESYNPUF_ID,ICD9_DGNS_CD_100\nP1,A\n")
    first_load_stats = get_parquet_file_stats(tmp_path / "lake/bronze/inpatient")
    evolved_csv = b"Unit No.,DESYNPUF_ID,ICD9_DGNS_CD_11,LOAD_ID,ICD9_DGNS_CD_100\n,P1,,,A\n7,P2,B,x,A\n"
    report = (
        write_and_load("2.csv", evolved_csv)
        .drop("feed")
        .orderBy("column_name")
        .collect()
    )
    first_path = "landing/inpatient/1.csv"
    second_path = "landing/inpatient/2.csv"
    assert report == [
        ("desynpuf_id", True, first_path, 2, 2, 2),
        ("icd9_dgns_cd_100", False, first_path, 2, 2, 1),
        ("icd9_dgns_cd_11", False, second_path, 2, 1, 1),
        ("load_id", False, second_path, 2, 1, 1),
        ("unit no.", False, second_path, 2, 1, 1),
    ]
    assert (
        first_load_stats.items()
        < get_parquet_file_stats(tmp_path / "lake/bronze/inpatient").items()
    )
    bronze_df = spark.sql(
        f"SELECT load_id, `unit no.`, sent_load_id FROM {lake_name}_bronze.inpatient"
    )
    assert sorted(bronze_df.collect()) == [(0, None, None), (1, "7", "x")]
    diagnoses_df = spark.table(f"{lake_name}_silver.diagnosis_normalized")
    actual = diagnoses_df.select("diagnosis_sequence", "diagnosis_code").collect()
    assert sorted(actual) == [(11, "B"), (12, "A"), (12, "A")]
