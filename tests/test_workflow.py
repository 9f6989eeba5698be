"""End-to-end tests from landing files to reports, via the Python API and the CLI."""

import json

import pyarrow.parquet as pq
import pytest

from claimlake import cli
from claimlake.duckdb_sql import load_sql_statements
from claimlake.feeds import FEEDS
from claimlake.plans import gold, queries
from claimlake.plans.workflow import REPORTS, RunLog, WorkflowStopped, run_workflow
from claimlake.runtime import unique_name
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, get_parquet_file_stats, run_sql

LANDING_FILES = made_up.landing_files()
IS_VALID_BY_PATH = {
    report["file_path"]: report["valid"]
    for report in brute_force.file_reports(LANDING_FILES)
    if report["feed"] in FEEDS
}


def compute_expected_report(report_name, data_dir):
    """Compute the expected report in DuckDB from the valid files, parsed line by line."""
    valid_files = [
        file for file in LANDING_FILES if IS_VALID_BY_PATH.get(file["file_path"])
    ]
    for feed in FEEDS:
        table = made_up.make_bronze_table(
            feed, brute_force.iter_bronze_rows(valid_files, feed)
        )
        pq.write_table(table, data_dir / f"{feed}.parquet")
    return run_sql(str(data_dir), load_sql_statements(queries)[f"report_{report_name}"])


def test_workflow_resumes_after_failure_and_is_idempotent(
    spark, landing_dir, arrivals, tmp_path, monkeypatch
):
    lake_dir = tmp_path / "lake"
    name = unique_name("claims")
    log = RunLog(str(lake_dir / "runs"), "first")

    def run(run_id):
        return run_workflow(
            spark,
            landing_dir,
            str(lake_dir),
            name=name,
            arrivals=arrivals,
            run_id=run_id,
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold, "run_gold", lambda *args, **kwargs: 1 / 0)
        run("first")
    stages = ("silver", "gold", "quality", "workflow")
    assert [log.status(stage) for stage in stages] == [
        "succeeded",
        "failed",
        None,
        "failed",
    ]
    bronze_stats = get_parquet_file_stats(lake_dir / "bronze")
    silver_stats = get_parquet_file_stats(lake_dir / "silver")

    resumed_reports = run("first")
    assert {log.status(stage) for stage in stages} == {"succeeded"}
    assert get_parquet_file_stats(lake_dir / "silver") == silver_stats
    for report in REPORTS:
        assert_same_rows(
            resumed_reports[report], compute_expected_report(report, tmp_path)
        )

    rerun_reports = run("second")
    assert get_parquet_file_stats(lake_dir / "bronze") == bronze_stats
    for report in REPORTS:
        assert_same_rows(
            rerun_reports[report], compute_expected_report(report, tmp_path)
        )

    quarantine_dir = lake_dir / "quarantine"
    assert {
        f"landing/{path.relative_to(quarantine_dir)}": path.read_bytes()
        for path in quarantine_dir.rglob("*.csv")
    } == {
        f["file_path"]: f["file_content"]
        for f in LANDING_FILES
        if IS_VALID_BY_PATH.get(f["file_path"]) is False
    }


def test_strict_mode_aborts_before_bronze(spark, landing_dir, tmp_path):
    with pytest.raises(WorkflowStopped, match="carrier ERROR, outpatient FAILED"):
        run_workflow(spark, landing_dir, str(tmp_path), strict=True, run_id="strict")
    assert RunLog(str(tmp_path / "runs"), "strict").status("validation") == "failed"
    assert not (tmp_path / "bronze").exists()


def test_cli_builds_queryable_tables_from_archives(spark, tmp_path, capsys):
    archives = {
        f"{feed}/all.zip": made_up.make_zip_archive(
            ("a.csv", made_up.make_csv_file(feed))
        )
        for feed in FEEDS
    }
    downloads_dir = made_up.write_files(tmp_path / "downloads", archives)
    extracted_dir, landing_dir, lake_dir = (
        str(tmp_path / name) for name in ("extracted", "landing", "lake")
    )
    name = unique_name("claims")

    assert cli.main(["extract", downloads_dir, extracted_dir]) == 0
    assert cli.main(["deliver", extracted_dir, landing_dir]) == 0
    assert cli.main(["run", landing_dir, lake_dir, "--strict", "--name", name]) == 0
    assert "total_payment" in capsys.readouterr().out
    patient_count_df = spark.sql(f"""SELECT count(*) FROM {name}_gold.dim_patient
            JOIN {name}_gold.patient_summary USING (patient_key) WHERE is_current""")
    assert patient_count_df.first()[0] == 70


def test_cli_runs_each_stage_as_subcommand(spark, landing_dir, tmp_path, capsys):
    bronze_db, silver_db, gold_db = (
        unique_name(layer) for layer in ("bronze", "silver", "gold")
    )
    commands = [
        ["schemas", landing_dir, f"{tmp_path}/raw"],
        [
            "bronze",
            landing_dir,
            f"{tmp_path}/bronze",
            "--feed",
            "inpatient",
            "--database",
            bronze_db,
        ],
        [
            "silver",
            bronze_db,
            f"{tmp_path}/silver",
            "--database",
            silver_db,
            "--as-of",
            "2011-01-01",
        ],
        ["gold", silver_db, f"{tmp_path}/gold", "--database", gold_db],
        ["repair", gold_db, "fact_claims", "dim_date"],
        [
            "ingest",
            landing_dir,
            f"{tmp_path}/streamed",
            "--database",
            unique_name("streamed"),
        ],
    ]
    assert [cli.main(command) for command in commands] == [0] * len(commands)
    assert "`clm_pmt_amt` string" in capsys.readouterr().out
    assert spark.table(f"{gold_db}.fact_claims").count() == 120


def test_cli_exit_code_reflects_validation_result(spark, landing_dir, tmp_path):
    assert (
        cli.main(["validate", landing_dir, str(tmp_path), "--feed", "inpatient"]) == 0
    )
    assert (
        cli.main(["validate", landing_dir, str(tmp_path), "--feed", "outpatient"]) == 1
    )


def test_cli_writes_named_query_result_to_parquet(spark, dirty_dir, tmp_path):
    output_path = str(tmp_path / "trend")
    assert (
        cli.main(["query", "monthly_spend_trend", dirty_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 144


def test_bronze_preserves_extra_diagnosis_columns_with_custom_rules(spark, tmp_path):
    columns = ["DESYNPUF_ID", "ICD9_DGNS_CD_4"]
    contents = {
        "landing/outpatient/a.csv": f"{','.join(columns)}\nP1,A10\n".encode(),
        "rules.json": json.dumps(
            [{"feed": "outpatient", "min_rows": 1, "required_columns": columns}]
        ).encode(),
    }
    base_dir = made_up.write_files(tmp_path, contents)
    database = unique_name("bronze")
    common_args = [
        f"{base_dir}/landing",
        f"{base_dir}/lake",
        "--rules",
        f"{base_dir}/rules.json",
    ]
    assert cli.main(["validate", *common_args, "--head-sample"]) == 0
    assert (
        cli.main(
            ["bronze", *common_args, "--feed", "outpatient", "--database", database]
        )
        == 0
    )
    assert spark.table(f"{database}.outpatient").first().icd9_dgns_cd_4 == "A10"
