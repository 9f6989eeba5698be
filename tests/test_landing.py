"""Tests for listing, routing, validating and profiling landing files, packed or in folders."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimlake.feeds import DEFAULT_RULES, FEEDS, FeedRule
from claimlake.plans import bronze, profiling, queries, validation
from claimlake.sources import landing
from claimlake.sources.tables import read_rules, read_table
from claimlake.streaming.queries import stream_validate_files
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_rows

LANDING_FILES = made_up.landing_files()

JOBS = {
    "routes": lambda files_df: landing.route_files(files_df, FEEDS),
    "file_reports": validation.file_reports,
    "blank_counts": validation.blank_counts,
    "malformed_lines": validation.malformed_lines,
    "head_samples": validation.head_sample_reports,
    "schema_drift": profiling.schema_drift,
    "column_profile": profiling.column_profile,
    "reconciliation": bronze.load_reconciliation,
}


@pytest.fixture(params=["packed", "folder in small blocks"])
def files(request, spark, dirty_dir, landing_dir, arrivals, configure):
    if request.param == "packed":
        return landing.load_packed_landing_files(
            read_table(spark, dirty_dir, "landing_files")
        )
    configure(landing.BLOCK_BYTES_SETTING, 97)
    return landing.list_landing_files(spark, landing_dir, arrivals=arrivals)


@pytest.mark.parametrize("job", JOBS)
def test_file_jobs_match_brute_force(files, job):
    expected = list(getattr(brute_force, job)(LANDING_FILES))
    assert_same_rows(JOBS[job](files).select(*expected[0]), expected)


@pytest.mark.parametrize("job", JOBS)
def test_file_jobs_match_brute_force_on_fuzzed_files(spark, job):
    fuzzed_files = made_up.make_fuzzed_files(1500)
    expected = list(getattr(brute_force, job)(fuzzed_files))
    packed_df = landing.load_packed_landing_files(
        spark.createDataFrame(pa.Table.from_pylist(fuzzed_files))
    )
    assert_same_rows(JOBS[job](packed_df.repartition(2)).select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("query", "restated"),
    [
        (queries.validation_failure_digest, brute_force.failure_digest),
        (queries.validate_blank_counts, brute_force.blank_counts),
        (queries.validate_malformed_lines, brute_force.malformed_lines),
        (queries.validate_head_sample, brute_force.head_samples),
        (queries.quality_schema_drift, brute_force.schema_drift),
        (queries.bronze_load_reconciliation, brute_force.reconciliation),
        (stream_validate_files, brute_force.outcomes),
    ],
)
def test_file_queries_match_brute_force_on_sample_data(
    spark, sample_dir, query, restated
):
    rows = pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist()
    assert_same_rows(query(spark, sample_dir), restated(rows))


def test_default_rules_match_settings_table(spark, sample_dir):
    assert read_rules(spark, sample_dir) == DEFAULT_RULES


@pytest.mark.parametrize("block_bytes", [1, 2, 5, 20_000])
def test_lines_are_preserved_across_block_boundaries(
    spark, configure, tmp_path, block_bytes
):
    configure(landing.BLOCK_BYTES_SETTING, block_bytes)
    # Deliberately invalid UTF-8, with CR, LF and CRLF line endings at and near block boundaries.
    content = (
        b"H\r\n\r\na\xff\r\rb\n\nc\xc3\xa9\r\n" + b"x" * (2 * block_bytes) + b"\r\nend"
    )
    landing_path = made_up.write_files(tmp_path, {"feed/f.csv": content})
    lines_df = landing.read_numbered_lines(
        landing.list_landing_files(spark, landing_path)
    )
    actual = dict(lines_df.selectExpr("line_number", "binary(line)").collect())
    assert actual == dict(enumerate(content.splitlines()[1:], 1))


def test_landing_lines_returns_every_line_as_decoded_text(spark, dirty_dir):
    rows = collect_rows(queries.landing_lines(spark, dirty_dir))
    lines = {(row["file_path"], row["line_number"]): row["line"] for row in rows}
    expected = {
        (file.path, line_number): line
        for file in brute_force.parse_csv_files(LANDING_FILES, readable=True)
        for line_number, line in enumerate(file.lines, 1)
    }
    assert {
        key: None if "\ufffd" in line else line for key, line in lines.items()
    } == expected


def test_listing_includes_hidden_files_and_skips_top_level_files(spark, tmp_path):
    names = ["a/_first.csv", "a/.second.csv", "a/12:30 é.csv", "b/[x]/*.csv"]
    landing_path = made_up.write_files(
        tmp_path, dict.fromkeys([*names, "loose.csv"], b"A\n1\n")
    )
    files_df = landing.list_landing_files(spark, f"file://{landing_path}/")
    made_up.write_files(tmp_path, {"a/later.csv": b""})
    reports_df = validation.file_reports(files_df).select("file_path", "valid")
    assert dict(reports_df.collect()) == {f"landing/{name}": True for name in names}


def test_delivery_keeps_all_files_when_basenames_collide(spark, tmp_path):
    initial_files = {
        "carrier/a/x.csv": b"1",
        "carrier/y.csv": b"",
        "carrier/z.txt": b"3",
    }
    for new_files in (initial_files, {"carrier/b/x.csv": b"2"}):
        source_path = made_up.write_files(tmp_path / "source", new_files)
        landing.deliver_files(spark, source_path, str(tmp_path / "landing"), FEEDS)
    delivered = {
        f.name: f.read_bytes() for f in (tmp_path / "landing").rglob("*") if f.is_file()
    }
    assert sorted(delivered.values()) == [b"", b"1", b"2"]
    assert delivered["y.csv"] == b""


def test_validation_stores_reports_feed_status_and_digests(
    spark, landing_dir, tmp_path
):
    result = validation.validate_landing(spark, landing_dir, str(tmp_path))
    assert_same_rows(
        result.feed_status.drop("checked_at"), brute_force.feed_status(LANDING_FILES)
    )
    digest_df = validation.build_failure_digest(result.file_reports)
    assert_same_rows(digest_df, brute_force.failure_digest(LANDING_FILES))

    reports = {
        row.file_path.split("/", 2)[2]: row for row in result.file_reports.collect()
    }
    assert reports["good.csv"].errors == reports["good.csv"].warnings == []
    assert reports["short.csv"].errors == ["Only 49 rows, but 50 are needed"]
    assert reports["lacking.csv"].errors == ["The header lacks CLM_ID, SEGMENT"]
    assert reports["blank ids.csv"].errors == ["DESYNPUF_ID is blank in 6.3% of rows"]
    assert reports["latin1.csv"].errors[:2] == [
        "Line 4 is not UTF-8",
        "Line 5 is not UTF-8",
    ]
    assert reports["teeth.csv"].valid
    assert reports["teeth.csv"].warnings == ["The file has only 8 bytes"]

    messages = {row.feed: row.message for row in result.digests.collect()}
    assert (
        messages["dental"]
        == "Invalid files: 1\nlanding/dental/none.csv: insufficient_rows"
    )
    assert messages["outpatient"].endswith("more not shown")


def test_validates_single_feed_with_custom_rules(spark, landing_dir, tmp_path):
    rules = {"inpatient": FeedRule("inpatient", 121, ("DESYNPUF_ID",))}
    result = validation.validate_landing(
        spark, landing_dir, str(tmp_path), feed="inpatient", rules=rules
    )
    assert result.feed_status.select("feed", "status_code").collect() == [
        ("inpatient", 400)
    ]


def test_missing_landing_folder_reports_error_for_every_feed(spark, tmp_path):
    result = validation.validate_landing(
        spark, str(tmp_path / "absent"), str(tmp_path / "out")
    )
    status_df = result.feed_status.select("feed", "validation_status")
    assert dict(status_df.collect()) == dict.fromkeys(FEEDS, "ERROR")


def test_head_sample_warns_only_for_large_files(spark, dirty_dir):
    files_df = landing.load_packed_landing_files(
        read_table(spark, dirty_dir, "landing_files")
    )
    reports = validation.head_sample_reports(files_df).collect()
    assert any(row.warning for row in reports)
    assert all(row.is_large_file == bool(row.warning) for row in reports)


def test_infer_schemas_stores_one_valid_schema_per_feed(spark, tmp_path):
    content = b"DESYNPUF_ID,Day,N,Cost,Note\n007,20090101,1,2.5,x\n008,20090102,2,3,\n"
    landing_path = made_up.write_files(tmp_path / "landing", {"carrier/a.csv": content})
    profiling.infer_schemas(spark, landing_path, str(tmp_path / "raw"))
    ((feed, schema),) = spark.read.parquet(str(tmp_path / "raw" / "schemas")).collect()
    assert feed == "carrier"
    assert dict(spark.createDataFrame([], schema).dtypes) == {
        "desynpuf_id": "string",
        "day": "date",
        "n": "bigint",
        "cost": "double",
        "note": "string",
    }


def test_file_reports_support_head_sampling(files):
    expected = [
        row
        for row in brute_force.head_samples(LANDING_FILES)
        if row["setting"] == "quick"
    ]
    common_columns = [
        "file_path",
        "row_count",
        "sampled_rows",
        "malformed_rows",
        "blank_ids",
    ]
    reports_df = validation.file_reports(files, sample=validation.HEAD_SAMPLES[1])
    is_large_file_expr = (
        "exists(warnings, text -> startswith(text, 'Large file')) AS is_large_file"
    )
    assert_same_rows(
        reports_df.filter("row_count IS NOT NULL").selectExpr(
            *common_columns, is_large_file_expr
        ),
        [
            {name: row[name] for name in (*common_columns, "is_large_file")}
            for row in expected
        ],
    )


def test_path_without_scheme_resolves_same_as_spark(spark, landing_dir):
    first_file = landing.list_landing_files(spark, landing_dir, ["inpatient"]).first()
    assert (
        first_file.location
        == spark.read.load(f"{landing_dir}/inpatient", "binaryFile").first().path
    )
