"""Entry points for running the streaming jobs on a data directory.

Each function reads the directory's tables as streams, processes all available data into a new
directory under ``spark.checkpoint.dir``, and returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.feeds import CLAIM_FEEDS, FACILITY_FEEDS, PAID_FEEDS, PATIENT
from claimlake.operators.history import VALIDITY_COLUMNS
from claimlake.plans.silver import enrich_patients
from claimlake.runtime import new_scratch_path
from claimlake.sources.tables import read_rules, read_table
from claimlake.streaming import claims, files, patients, prescriptions
from claimlake.streaming.runner import read_table_streams


def stream_validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing files and return the log of accepted, quarantined and ignored files."""
    files_df = _stream(spark, data_dir, "landing_files")
    target = new_scratch_path(spark, "validated_files")
    return files.validate_arrivals(files_df, target, read_rules(spark, data_dir))


def stream_claims_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and payments by year and type from the streaming claim feeds."""
    feeds = read_table_streams(spark, data_dir, CLAIM_FEEDS)
    return claims.maintain_claims_report(
        feeds, new_scratch_path(spark, "claims_report")
    )


def stream_high_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each high-cost claim, with patient attributes as of the service date."""
    feeds = read_table_streams(spark, data_dir, FACILITY_FEEDS)
    beneficiary_df = read_table(spark, data_dir, "beneficiary")
    return claims.emit_high_cost_alerts(
        feeds, beneficiary_df, new_scratch_path(spark, "alerts")
    )


def stream_dedup_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prescription fills, regardless of how often or how late they are redelivered."""
    fills_df = _stream(spark, data_dir, "prescription")
    return prescriptions.pass_on_once(
        fills_df, new_scratch_path(spark, "distinct_fills")
    )


def stream_drug_spend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fill count and spend per drug over four-week sliding windows of service date."""
    fills_df = _stream(spark, data_dir, "prescription")
    return prescriptions.monitor_drug_spend(
        fills_df, new_scratch_path(spark, "drug_spend")
    )


def stream_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 patient history from a stream of snapshots."""
    snapshots_df = _stream(spark, data_dir, "beneficiary")
    history_df = patients.maintain_scd2_history(
        snapshots_df, new_scratch_path(spark, "patient_history")
    )
    output_cols = (
        "patient_version",
        "gender",
        "sp_state_code",
        "chronic_condition_count",
    )
    return enrich_patients(history_df).select(PATIENT, *output_cols, *VALIDITY_COLUMNS)


def stream_patient_spend_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the load at which each patient's yearly spend first exceeded the high-cost threshold."""
    feeds = read_table_streams(spark, data_dir, PAID_FEEDS)
    return patients.track_spend_threshold(
        feeds, new_scratch_path(spark, "spend_threshold")
    )


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table_streams(spark, data_dir, [name])[name]
