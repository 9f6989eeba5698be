"""Schema evolution: load feeds that gain columns over time without losing columns or code slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.feeds import DEFAULT_RULES, Rules
from claimlake.operators.reshape import union_by_name
from claimlake.plans import silver
from claimlake.plans.bronze import BronzeTable
from claimlake.runtime import run_in_parallel
from claimlake.sources.landing import list_landing_files
from claimlake.sources.tables import write_table

CODE_TABLES = ("diagnosis_normalized", "procedure_normalized")


def load_evolving_feeds(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    rules: Rules = DEFAULT_RULES,
    *,
    name: str = "claims",
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Load new landing files into bronze tables with schema evolution, and unpivot all code slots.

    The job is idempotent: rerunning it, or restarting after an interruption, adds no duplicates.

    Args:
        spark: the Spark session.
        landing_dir: the landing directory, with one subdirectory per feed.
        target_dir: the output directory for ``bronze``, ``silver`` and ``column_report``.
        rules: the feeds to load and their expected columns.
        name: the database name prefix, giving ``NAME_bronze`` and ``NAME_silver``.
        manifest: ``file_path`` and ``landed_at`` of each delivered file. A file that cannot be
            opened is quarantined, and is loaded once it becomes available.

    Returns:
        The written column report. For each feed and column, it gives whether the column is
        ``in_rules``, the ``first_file`` that contained it, and its row, non-null and distinct
        value counts.
    """
    files_df = list_landing_files(
        spark, landing_dir, rules, arrivals=manifest, manifest=manifest
    )

    def load_and_report(feed: str) -> DataFrame:
        table = BronzeTable(spark, f"{target_dir}/bronze", rules[feed], widen=True)
        table.load(files_df)
        table.register(f"{name}_bronze")
        return table.column_report()

    reports = run_in_parallel(spark, load_and_report, rules)
    silver.run_silver(
        spark,
        f"{name}_bronze",
        f"{target_dir}/silver",
        database=f"{name}_silver",
        tables=CODE_TABLES,
    )
    return write_table(union_by_name(reports.values()), f"{target_dir}/column_report")
