"""Entry points for running the batch jobs on a data directory.

Each function takes a session and a directory of ``NAME.parquet`` tables. Jobs that write tables
use a new directory under ``spark.checkpoint.dir``, and derive their result from the written data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.feeds import CLAIM_FEEDS, FEEDS, SERVICE_FEEDS, STUDY_END, Tables
from claimlake.operators.history import VALIDITY_COLUMNS
from claimlake.operators.reshape import union_by_name
from claimlake.plans import (
    audit,
    bronze,
    gold,
    history,
    profiling,
    quality,
    reports,
    silver,
    validation,
)
from claimlake.plans.layers import LAYOUTS, publish_tables
from claimlake.runtime import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    unique_name,
)
from claimlake.sources import catalog
from claimlake.sources.landing import read_numbered_lines, load_packed_landing_files
from claimlake.sources.tables import (
    count_rows_by_partition,
    read_existing_tables,
    read_rules,
    read_table,
    read_tables,
    row_counts,
    save,
    write_table,
)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered data lines of the landing files, with invalid UTF-8 bytes replaced."""
    lines = read_numbered_lines(_read_landing_files(spark, data_dir))
    return lines.withColumn("line", F.make_valid_utf8("line"))


def validation_failure_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each failed feed, and return the files and errors it reports."""
    file_reports = validation.file_reports(
        _read_landing_files(spark, data_dir), read_rules(spark, data_dir)
    )
    digest = validation.build_failure_digest(materialize(file_reports))
    save(validation.build_alert_messages(digest), new_scratch_path(spark, "digests"))
    return digest


def validate_blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank fields per landing file and column."""
    return validation.blank_counts(_read_landing_files(spark, data_dir))


def validate_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing file lines that cannot be decoded."""
    return validation.malformed_lines(_read_landing_files(spark, data_dir))


def validate_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate only the first rows of large files. Warnings are written but not returned."""
    sample_reports = validation.head_sample_reports(
        _read_landing_files(spark, data_dir)
    )
    return write_table(sample_reports, new_scratch_path(spark, "head_samples")).drop(
        "warning"
    )


def quality_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between landing file headers and their feed's expected columns."""
    return profiling.schema_drift(
        _read_landing_files(spark, data_dir), read_rules(spark, data_dir)
    )


def bronze_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every landing line as empty, rejected, duplicate or loaded."""
    return bronze.load_reconciliation(
        _read_landing_files(spark, data_dir), read_rules(spark, data_dir)
    )


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and write the five bronze tables, and count the rows removed per source file."""
    tables = read_tables(spark, data_dir, FEEDS)
    return bronze.deduplicate_tables(tables, new_scratch_path(spark, "bronze"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each bronze table and derived silver table, without writing anything."""
    feeds = read_tables(spark, data_dir, FEEDS)
    silver_dfs = {
        name: silver.silver_table(name, feeds) for name in silver.SOURCE_FEEDS
    }
    return row_counts(
        {**feeds, **{name: df for name, df in silver_dfs.items() if df is not None}}
    )


def quality_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values lost when casting each typed column, by load year."""
    return audit.audit_cast_losses(read_tables(spark, data_dir, FEEDS))


def quality_claim_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined claims separately; return the quarantined ones with reasons."""
    feeds = read_tables(spark, data_dir, ("beneficiary", *CLAIM_FEEDS))
    validated_claims = audit.quarantine_claims(
        feeds, new_scratch_path(spark, "quarantine")
    )
    return validated_claims.filter("outcome = 'quarantined'").select(
        "claim_type", "desynpuf_id", "clm_id", "bronze_source_file", "reasons"
    )


def load_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each load run ingested into each service table."""
    return audit.audit_load_lineage(read_tables(spark, data_dir, SERVICE_FEEDS))


def scd2_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 patient history with a new version only when an attribute changes."""
    return history.compact_history(read_table(spark, data_dir, "beneficiary"))


def patient_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a patient's demographics or conditions, with old and new values."""
    return history.change_log(read_table(spark, data_dir, "beneficiary"))


def silver_beneficiary_clean(
    spark: SparkSession, data_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Write and return the enriched SCD2 patient history, with ages computed at ``as_of``."""
    beneficiary_clean = _materialize_silver_table(
        spark, data_dir, "beneficiary_clean", as_of
    )
    validity_columns_sql = ", ".join(VALIDITY_COLUMNS)
    return beneficiary_clean.selectExpr(
        f"* EXCEPT (patient_version, {validity_columns_sql})", *VALIDITY_COLUMNS
    )


def silver_claims_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all three claim feeds in a unified schema, logging row counts per feed."""
    name = "claims_unified"
    feeds = read_existing_tables(spark, data_dir, CLAIM_FEEDS)
    result = silver.write_silver(
        spark, feeds, new_scratch_path(spark, "silver"), tables=[name]
    )
    return _get_table_or_empty(spark, result.tables, name).drop("segment", "prvdr_num")


def silver_prescriptions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed prescription fills."""
    return _materialize_silver_table(spark, data_dir, "prescriptions_clean")


def silver_diagnosis_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per diagnosis on a hospital claim."""
    return _materialize_silver_table(spark, data_dir, "diagnosis_normalized")


def silver_procedure_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per procedure on a hospital claim."""
    return _materialize_silver_table(spark, data_dir, "procedure_normalized")


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job with ``data_dir`` as the bronze database, and count rows per partition."""
    lake_dir = new_scratch_path(spark, "lake")
    bronze_database = unique_name("bronze")
    catalog.create_database(spark, bronze_database, f"{lake_dir}/bronze")
    catalog.register_data_folder(spark, bronze_database, data_dir, FEEDS)
    result = silver.run_silver(
        spark,
        bronze_database,
        f"{lake_dir}/silver",
        database=unique_name("silver"),
        as_of=STUDY_END,
    )
    return union_by_name(
        count_rows_by_partition(df, name, LAYOUTS[name].partition_by)
        for name, df in result.tables.items()
    )


def gold_dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD2 patient dimension."""
    return _materialize_gold_table(spark, data_dir, "dim_patient")


def gold_dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the provider dimension."""
    return _materialize_gold_table(spark, data_dir, "dim_provider")


def gold_dim_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the diagnosis dimension."""
    return _materialize_gold_table(spark, data_dir, "dim_diagnosis")


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension."""
    return _materialize_gold_table(spark, data_dir, "dim_date")


def gold_fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the claims fact table."""
    return _materialize_gold_table(spark, data_dir, "fact_claims").drop(
        *gold.LINK_COLUMNS
    )


def gold_fact_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the prescriptions fact table."""
    return _materialize_gold_table(spark, data_dir, "fact_prescriptions").drop(
        *gold.LINK_COLUMNS
    )


def gold_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each patient's totals."""
    return _materialize_gold_table(spark, data_dir, "patient_summary")


def gold_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, run the gold job, and return each gold table's row count and total amount."""
    silver_database = unique_name("silver")
    _materialize_silver(
        spark, data_dir, silver.STANDARD_TABLES, database=silver_database
    )
    target = new_scratch_path(spark, "gold")
    gold_dfs = gold.run_gold(
        spark, silver_database, target, database=unique_name("gold")
    )
    return gold.compute_table_totals(gold_dfs).drop("version_sum")


def report_cost_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current patient counts and mean healthcare cost by gender, from the gold tables."""
    gold_dfs = _materialize_gold(spark, data_dir, ["dim_patient", "patient_summary"])
    return reports.cost_by_gender(gold_dfs["dim_patient"], gold_dfs["patient_summary"])


def report_claims_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim counts and payments by year and claim type, from the claims fact table."""
    return reports.claims_by_year_type(
        _materialize_gold_table(spark, data_dir, "fact_claims")
    )


def quality_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the related gold tables and count null and orphaned keys for each foreign key."""
    table_names = list(
        dict.fromkeys(
            table for foreign_key in quality.FOREIGN_KEYS for table in foreign_key[:2]
        )
    )
    return quality.check_referential_integrity(
        _materialize_gold(spark, data_dir, table_names)
    )


def quality_gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, run the data quality checks on them, and write the results."""
    table_names = ["dim_patient", "fact_claims", "fact_prescriptions"]
    silver_dfs = _materialize_silver(
        spark, data_dir, gold.required_silver_tables(table_names)
    )
    gold_dfs = gold.write_gold(
        spark, silver_dfs, new_scratch_path(spark, "gold"), tables=table_names
    )
    return write_table(
        quality.run_gold_checks(silver_dfs, gold_dfs),
        new_scratch_path(spark, "gold_checks"),
    )


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_packed_landing_files(read_table(spark, data_dir, "landing_files"))


def _read_required_feeds(
    spark: SparkSession, data_dir: str, silver_tables: Sequence[str]
) -> Tables:
    feeds = dict.fromkeys(
        feed for name in silver_tables for feed in silver.SOURCE_FEEDS[name]
    )
    return read_existing_tables(spark, data_dir, feeds)


def _materialize_silver(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    as_of: date = STUDY_END,
    database: str | None = None,
) -> Tables:
    feeds = _read_required_feeds(spark, data_dir, tables)
    target = new_scratch_path(spark, "silver")
    return publish_tables(
        spark,
        lambda name: silver.silver_table(name, feeds, as_of),
        tables,
        target,
        database,
    )


def _materialize_silver_table(
    spark: SparkSession, data_dir: str, name: str, as_of: date = STUDY_END
) -> DataFrame:
    return _get_table_or_empty(
        spark, _materialize_silver(spark, data_dir, [name], as_of), name
    )


def _get_table_or_empty(spark: SparkSession, stored: Tables, name: str) -> DataFrame:
    """Return a stored silver table, or an empty DataFrame if its source feeds were missing."""
    return stored[name] if name in stored else silver.empty_silver_table(spark, name)


def _materialize_gold(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Tables:
    """Write the given gold tables, computing their silver inputs on the fly."""
    silver_tables = gold.required_silver_tables(tables)
    feeds = _read_required_feeds(spark, data_dir, silver_tables)

    def build_silver_input(name: str) -> DataFrame | None:
        if name == "beneficiary_clean" and "dim_patient" not in tables:
            # The facts need only the snapshots' IDs and load dates, which cleaning doesn't change.
            return feeds.get("beneficiary")
        return silver.silver_table(name, feeds, STUDY_END)

    results = run_in_parallel(spark, build_silver_input, silver_tables)
    silver_dfs = {name: df for name, df in results.items() if df is not None}
    return gold.write_gold(
        spark, silver_dfs, new_scratch_path(spark, "gold"), tables=tables
    )


def _materialize_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _materialize_gold(spark, data_dir, [name])[name]
