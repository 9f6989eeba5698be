"""Streaming validation and ingestion of landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.feeds import DEFAULT_RULES, LOAD_ID, PATIENT, Rules, Tables
from claimlake.operators.reshape import union_by_name
from claimlake.plans.bronze import BronzeTable
from claimlake.plans.validation import file_reports
from claimlake.runtime import run_in_parallel
from claimlake.sources.landing import list_landing_files, load_packed_landing_files
from claimlake.sources.loads import LoadLog
from claimlake.sources.tables import PartitionLayout
from claimlake.streaming.runner import run_streams


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    *,
    database: str | None = None,
    rules: Rules = DEFAULT_RULES,
    arrivals: DataFrame | None = None,
    every: str | None = None,
) -> Tables:
    """Append the records of each new landing file to its feed's bronze table, keeping duplicates.

    Rejected lines and files go to the feed's quarantine. If ``database`` is set, each load is
    registered there. Returns the bronze tables.

    Each trigger lists the directory and compares it with the tables' ingestion ledgers, as a batch
    load does, so streaming and batch runs pick up the same files and can alternate. Spark's file
    source would skip empty files and names that start with a dot or an underscore. Files must be
    delivered atomically, for example by a rename.
    """
    tables = {feed: BronzeTable(spark, target, rule) for feed, rule in rules.items()}

    def ingest_new_files(trigger_df: DataFrame, batch_id: int) -> None:
        files_df = list_landing_files(spark, landing_dir, rules, arrivals)

        def load_table(table: BronzeTable) -> None:
            table.load(files_df, keep_copies=True)
            if database:
                table.register(database)

        run_in_parallel(spark, load_table, tables.values())

    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    run_streams(
        spark,
        {"ingest": rate_df.writeStream.foreachBatch(ingest_new_files)},
        target,
        every,
    )
    return {feed: table.read() for feed, table in tables.items()}


def summarize_ingested_files(bronze: Tables) -> DataFrame:
    """Count the rows and distinct patients per source file in the bronze tables."""
    combined_df = union_by_name(
        df.withColumn("feed", F.lit(feed)) for feed, df in bronze.items()
    )
    return combined_df.groupBy(
        "bronze_source_file", "feed", "bronze_load_timestamp"
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {PATIENT}) AS patient_count"),
    )


def validate_arrivals(
    packed_files_df: DataFrame,
    target: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Validate a stream of packed landing files, and return the log of their outcomes.

    Each CSV file is marked ``accepted`` or ``quarantined`` and stored unmodified in
    ``target/files``, partitioned by outcome. Any other file is only logged as ``ignored``.
    """
    spark = packed_files_df.sparkSession
    files_df = load_packed_landing_files(packed_files_df)
    log_schema = files_df.selectExpr("file_path", "feed", "'' AS outcome").schema
    log_table = LoadLog(spark, f"{target}/log", schema=log_schema)
    files_table = LoadLog(
        spark, f"{target}/files", layout=PartitionLayout(("outcome",))
    )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_df = file_reports(batch_df, rules).selectExpr(
            "file_path", "IF(valid, 'accepted', 'quarantined') AS outcome"
        )
        outcomes_df = batch_df.select("file_path", "feed").join(
            results_df, "file_path", "left"
        )
        log_table.add(batch_id, outcomes_df.fillna("ignored", "outcome"))
        # Spark knows the stored log's size, so it can broadcast it and not shuffle file contents.
        csv_outcomes_df = (
            log_table.read([batch_id])
            .filter("outcome != 'ignored'")
            .select("file_path", "outcome")
        )
        files_table.add(batch_id, batch_df.join(csv_outcomes_df, "file_path"))

    run_streams(
        spark,
        {"validate": files_df.writeStream.foreachBatch(validate_batch)},
        target,
        every,
    )
    return log_table.read().drop(LOAD_ID)
