"""Orchestrate the end-to-end pipeline from landing files to reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.feeds import DEFAULT_RULES, Rules, Tables
from claimlake.plans import gold, quality, reports, silver
from claimlake.plans.bronze import BronzeTable
from claimlake.plans.layers import publish_tables
from claimlake.plans.validation import write_validation_results
from claimlake.runtime import run_in_parallel, unique_name
from claimlake.sources import catalog
from claimlake.sources.files import copy_files, zone_relative_path
from claimlake.sources.landing import list_landing_files
from claimlake.sources.paths import qualify_path
from claimlake.sources.storage import StagedFiles, resolve_filesystem
from claimlake.sources.tables import save

log = logging.getLogger(__name__)

REPORTS = ("cost_by_gender", "claims_by_year_type")


class WorkflowStopped(RuntimeError):
    """Raised when a stage detects a failure that must abort the run."""


def require_validation_passed(feed_status_df: DataFrame) -> None:
    """Raise ``WorkflowStopped`` unless every feed passed validation."""
    failed_feeds = feed_status_df.filter("validation_status != 'PASSED'").collect()
    if failed_feeds:
        statuses = ", ".join(
            sorted(f"{row.feed} {row.validation_status}" for row in failed_feeds)
        )
        raise WorkflowStopped(f"Not every feed passed validation: {statuses}")


class RunLog:
    """Track the status of a run's stages in one small JSON file per stage."""

    def __init__(self, base_dir: str, run_id: str) -> None:
        self.folder = f"{base_dir}/{run_id}"
        self.run_id = run_id

    def record(self, stage: str, status: str, error: str | None = None) -> None:
        """Record a stage's status: ``running``, ``succeeded`` or ``failed``."""
        log.info("Run %s, stage %s: %s", self.run_id, stage, status)
        now = datetime.now(UTC).isoformat()
        entry = {
            "run_id": self.run_id,
            "stage": stage,
            "status": status,
            "error": error,
            "at": now,
        }
        with StagedFiles(self.folder) as staged, staged.create(f"{stage}.json") as file:
            file.write(json.dumps(entry).encode())

    def status(self, stage: str) -> str | None:
        """Return the last recorded status of a stage, or None if there is none."""
        filesystem, path = resolve_filesystem(f"{self.folder}/{stage}.json")
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with filesystem.open_input_file(path) as file:
            return json.loads(file.read())["status"]


def run_workflow(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    *,
    name: str = "claims",
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    as_of: date | None = None,
    arrivals: DataFrame | None = None,
    run_id: str | None = None,
) -> Tables:
    """Validate landing files, build all three layers, run quality checks and write both reports.

    Each stage reads the persisted output of earlier stages and is idempotent: bronze ingests
    only new files, and the downstream layers are fully rebuilt.

    Args:
        spark: the Spark session.
        landing_dir: the input directory, with one subdirectory per feed. It is never modified.
        target: the root directory for all output.
        name: the database name prefix: ``NAME_bronze``, ``NAME_silver`` and ``NAME_gold``.
        rules: the feeds to load and their validation rules.
        strict: abort before bronze unless every feed passes validation. Otherwise the valid
            files are loaded. Invalid files are copied to ``target/quarantine`` in both modes.
        as_of: the reference date for calculating age. Defaults to today.
        arrivals: a delivery log that overrides the file timestamps.
        run_id: the run's directory name under ``target/runs``. Pass the ID of an interrupted run
            to resume it and skip its completed stages.

    Returns:
        The report tables, keyed by name.
    """
    target = qualify_path(spark, target)
    stages = _WorkflowStages(
        spark, landing_dir, target, name, rules, strict, as_of, arrivals
    )
    run_log = RunLog(
        f"{target}/runs", run_id or unique_name(f"{datetime.now(UTC):%Y%m%dT%H%M%S}")
    )
    stage_runners: dict[str, Callable[[], None]] = {
        "validation": stages.validate,
        "bronze": stages.load_bronze,
        "silver": stages.build_silver,
        "gold": stages.build_gold,
        "quality": stages.check_quality,
        "reports": stages.store_reports,
    }
    can_skip = True
    for stage, run_stage in stage_runners.items():
        can_skip = (
            can_skip and run_log.status(stage) == "succeeded" and stages.is_known(stage)
        )
        if can_skip:
            continue
        run_log.record(stage, "running")
        try:
            run_stage()
        except Exception as error:
            run_log.record(stage, "failed", str(error))
            run_log.record("workflow", "failed", f"Stage {stage} failed")
            raise
        run_log.record(stage, "succeeded")
    run_log.record("workflow", "succeeded")
    return catalog.load_tables(spark, stages.database("gold"), REPORTS)


@dataclass(frozen=True)
class _WorkflowStages:
    spark: SparkSession
    landing_dir: str
    target: str
    name: str
    rules: Rules
    strict: bool
    as_of: date | None
    arrivals: DataFrame | None

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def is_known(self, stage: str) -> bool:
        """Return whether the stage's database, if it has one, still exists in the catalog.

        An in-memory catalog loses its databases on restart.
        """
        is_layer = stage in ("bronze", "silver", "gold")
        return not is_layer or self.spark.catalog.databaseExists(self.database(stage))

    def validate(self) -> None:
        files_df = list_landing_files(
            self.spark, self.landing_dir, self.rules, self.arrivals
        )
        result = write_validation_results(
            files_df, self.rules, self.rules, f"{self.target}/validation"
        )

        def filter_files(condition: str) -> DataFrame:
            return files_df.join(
                result.file_reports.filter(condition), "file_path", "left_semi"
            )

        copy_files(
            filter_files("NOT valid"), f"{self.target}/quarantine", zone_relative_path()
        )
        if self.strict:
            require_validation_passed(result.feed_status)
        save(filter_files("valid"), f"{self.target}/validation/valid_files")

    def load_bronze(self) -> None:
        valid_files_df = self.spark.read.parquet(
            f"{self.target}/validation/valid_files"
        )

        def load_feed(feed: str) -> None:
            table = BronzeTable(self.spark, f"{self.target}/bronze", self.rules[feed])
            table.load(valid_files_df)
            table.register(self.database("bronze"))

        run_in_parallel(self.spark, load_feed, self.rules)

    def build_silver(self) -> None:
        silver.run_silver(
            self.spark,
            self.database("bronze"),
            f"{self.target}/silver",
            database=self.database("silver"),
            tables=tuple(silver.SOURCE_FEEDS),
            as_of=self.as_of,
        )

    def build_gold(self) -> None:
        target = f"{self.target}/gold"
        database = self.database("gold")
        gold.run_gold(self.spark, self.database("silver"), target, database=database)

    def check_quality(self) -> None:
        silver_tables = catalog.load_tables(
            self.spark, self.database("silver"), silver.SOURCE_FEEDS
        )
        gold_tables = self._gold_tables()
        checks = {
            "gold_checks": lambda: quality.run_gold_checks(silver_tables, gold_tables),
            "referential_integrity": lambda: quality.check_referential_integrity(
                gold_tables
            ),
        }
        results = publish_tables(
            self.spark, lambda name: checks[name](), checks, f"{self.target}/quality"
        )
        is_blocking_failure = ~F.col("passed") & ~F.col("check_name").isin(
            *quality.SOURCE_CHECKS
        )
        failed_checks = sorted(
            row.check_name
            for row in results["gold_checks"].filter(is_blocking_failure).collect()
        )
        if failed_checks:
            raise WorkflowStopped(
                f"The gold layer failed these checks: {', '.join(failed_checks)}"
            )

    def store_reports(self) -> None:
        gold_tables = self._gold_tables()
        report_dfs = {
            "cost_by_gender": reports.cost_by_gender(
                gold_tables["dim_patient"], gold_tables["patient_summary"]
            ),
            "claims_by_year_type": reports.claims_by_year_type(
                gold_tables["fact_claims"]
            ),
        }
        publish_tables(
            self.spark,
            report_dfs.get,
            REPORTS,
            f"{self.target}/reports",
            self.database("gold"),
        )

    def _gold_tables(self) -> Tables:
        return catalog.load_tables(self.spark, self.database("gold"), gold.TABLES)
