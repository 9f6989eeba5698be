"""Silver layer: typed, enriched and unified tables. Bronze rows are not filtered or deduplicated."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.feeds import (
    CLAIM_FEEDS,
    DEFAULT_RULES,
    DIAGNOSIS_COLUMN_PREFIX,
    FEEDS,
    HIGH_COST_THRESHOLD,
    LOAD_ID,
    PATIENT,
    PROCEDURE_COLUMN_PREFIX,
    Tables,
    get_arrival_order_columns,
)
from claimlake.functions import demographics, money
from claimlake.functions.parsing import number, strict_date, whole_number
from claimlake.operators.history import build_scd2_from_snapshots
from claimlake.operators.reshape import slot_columns, union_by_name, unpivot_slots
from claimlake.operators.skew import HotKeys
from claimlake.plans.bronze import bronze_schema
from claimlake.plans.layers import publish_tables
from claimlake.sources import catalog
from claimlake.sources.tables import create_empty_table, row_counts

log = logging.getLogger(__name__)

DATABASE = "claims_silver"

# Source feeds for each silver table.
SOURCE_FEEDS = {
    "beneficiary_clean": ("beneficiary",),
    "claims_unified": CLAIM_FEEDS,
    "prescriptions_clean": ("prescription",),
    "diagnosis_normalized": ("inpatient",),
    "procedure_normalized": ("inpatient",),
}
STANDARD_TABLES = tuple(name for name in SOURCE_FEEDS if name != "procedure_normalized")

# Column summed as each table's control total, used to quickly reconcile two builds.
CONTROL_TOTAL_COLUMNS = {
    "beneficiary_clean": "chronic_condition_count",
    "claims_unified": "payment_amount",
    "prescriptions_clean": "total_cost",
    "diagnosis_normalized": "diagnosis_sequence",
    "procedure_normalized": "procedure_sequence",
}


@dataclass(frozen=True)
class SilverRunResult:
    """Result of a silver run: written tables, missing feeds, and input and output row counts."""

    tables: Tables
    absent_feeds: tuple[str, ...]
    row_counts: dict[str, int]


def run_silver(
    spark: SparkSession,
    bronze_database: str,
    target: str,
    *,
    database: str = DATABASE,
    tables: Sequence[str] = STANDARD_TABLES,
    as_of: date | None = None,
) -> SilverRunResult:
    """Rebuild the silver tables in ``target`` from a bronze database, and register them."""
    catalog_tables = catalog.load_tables(spark, bronze_database, FEEDS)
    bronze = {feed: df.drop(LOAD_ID) for feed, df in catalog_tables.items()}
    return write_silver(
        spark, bronze, target, database=database, tables=tables, as_of=as_of
    )


def write_silver(
    spark: SparkSession,
    bronze: Tables,
    target: str,
    *,
    database: str | None = None,
    tables: Sequence[str] = STANDARD_TABLES,
    as_of: date | None = None,
) -> SilverRunResult:
    """Write the ``tables`` that can be built from the available feeds and return a run summary."""
    required_feeds = dict.fromkeys(
        feed for name in tables for feed in SOURCE_FEEDS[name]
    )
    missing_feeds = tuple(feed for feed in required_feeds if feed not in bronze)
    for feed in missing_feeds:
        log.warning("Bronze table %s is absent; building silver without it", feed)
    build_table = partial(silver_table, bronze=bronze, as_of=as_of)
    written_tables = publish_tables(spark, build_table, tables, target, database)
    tables_to_count = {
        **{feed: bronze[feed] for feed in required_feeds if feed in bronze},
        **written_tables,
    }
    counts = dict(row_counts(tables_to_count).collect()) if tables_to_count else {}
    for name, row_count in counts.items():
        log.info("%s: %d rows", name, row_count)
    return SilverRunResult(written_tables, missing_feeds, counts)


def compute_control_totals(
    spark: SparkSession, written_tables: Tables, tables: Sequence[str] = STANDARD_TABLES
) -> DataFrame:
    """Return one row per table with its ``written`` flag, ``row_count`` and ``control_total``."""

    def compute_table_totals(name: str) -> DataFrame:
        measure = CONTROL_TOTAL_COLUMNS[name]
        df = (
            written_tables[name]
            if name in written_tables
            else create_empty_table(spark, f"{measure} int")
        )
        return df.select(
            F.expr(f"'{name}' AS table_name"),
            F.expr(f"{name in written_tables} AS written"),
            F.expr("count(*) AS row_count"),
            F.expr(money.total_or_zero(measure)).alias("control_total"),
        )

    return union_by_name(map(compute_table_totals, tables))


def silver_table(
    name: str, bronze: Tables, as_of: date | None = None
) -> DataFrame | None:
    """Build the named silver table, or return None if its feeds or code columns are missing."""
    sources = {feed: bronze[feed] for feed in SOURCE_FEEDS[name] if feed in bronze}
    if not sources:
        return None
    builders = {
        "beneficiary_clean": lambda: clean_beneficiaries(sources["beneficiary"], as_of),
        "claims_unified": lambda: unify_claims(sources),
        "prescriptions_clean": lambda: clean_prescriptions(sources["prescription"]),
        "diagnosis_normalized": lambda: normalize_diagnoses(sources["inpatient"]),
        "procedure_normalized": lambda: normalize_procedures(sources["inpatient"]),
    }
    return builders[name]()


def empty_silver_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of the named silver table."""
    schemas = {feed: bronze_schema(DEFAULT_RULES[feed]) for feed in SOURCE_FEEDS[name]}
    return silver_table(
        name, {feed: create_empty_table(spark, schemas[feed]) for feed in schemas}
    )


def patient_versions(
    snapshots: DataFrame, hot: HotKeys | None = None, shuffled_by: Sequence[str] = ()
) -> DataFrame:
    """Build an SCD Type 2 history from raw patient snapshots, effective from their load date.

    Rows with a null patient ID are treated as a single patient.
    """
    order_columns = get_arrival_order_columns(snapshots)
    return build_scd2_from_snapshots(
        snapshots,
        PATIENT,
        order_columns,
        "bronze_load_date",
        "patient_version",
        hot,
        shuffled_by,
    )


def enrich_patients(snapshots: DataFrame, as_of: date | None = None) -> DataFrame:
    """Parse birth and death dates and add age on ``as_of``, labels and chronic condition count."""
    parsed_dates = {
        name: strict_date(name) for name in ("bene_birth_dt", "bene_death_dt")
    }
    return snapshots.withColumns(parsed_dates).withColumns(
        {
            "age": demographics.age("bene_birth_dt", as_of),
            "is_deceased": F.isnotnull("bene_death_dt"),
            "gender": demographics.gender(),
            "race": demographics.race(),
            "chronic_condition_count": demographics.chronic_condition_count(
                snapshots.columns
            ),
        }
    )


def clean_beneficiaries(
    beneficiary_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return every patient snapshot as an SCD Type 2 version enriched with demographics."""
    return enrich_patients(patient_versions(beneficiary_df), as_of)


def claim_payment(claims_df: DataFrame) -> Column:
    """Return the parsed claim payment amount, or 0 if the feed has no payment column."""
    return number("clm_pmt_amt") if "clm_pmt_amt" in claims_df.columns else F.lit(0.0)


def unify_claims(
    bronze: Tables, high_cost_threshold: float = HIGH_COST_THRESHOLD
) -> DataFrame:
    """Union the available claim feeds into a common schema. Also supports streaming DataFrames.

    ``segment`` and ``prvdr_num`` are passed through for the gold layer and are null for feeds
    that lack them.
    """
    claim_dfs = (
        _standardize_claims(bronze[feed], feed)
        for feed in CLAIM_FEEDS
        if feed in bronze
    )
    return union_by_name(claim_dfs).selectExpr(
        PATIENT,
        "clm_id",
        "clm_from_dt",
        "clm_thru_dt",
        "claim_type",
        "datediff(clm_thru_dt, clm_from_dt) + 1 AS claim_duration_days",
        "year(clm_from_dt) AS claim_year",
        "month(clm_from_dt) AS claim_month",
        "payment_amount",
        "bronze_load_timestamp",
        f"coalesce(payment_amount > {high_cost_threshold}D, false) AS is_high_cost",
        "segment",
        "prvdr_num",
    )


def clean_prescriptions(prescription_df: DataFrame) -> DataFrame:
    """Parse prescription dates and measures, and add the year, month and cost per day.

    ``patient_pay`` is 0 if the source column is null or missing, and null if it cannot be parsed.
    """
    patient_pay = F.lit(0.0)
    if "ptnt_pay_amt" in prescription_df.columns:
        patient_pay = F.nvl2("ptnt_pay_amt", number("ptnt_pay_amt"), patient_pay)
    typed_df = prescription_df.withColumn(
        "srvc_dt", strict_date("srvc_dt")
    ).withColumns(
        {
            "prescription_year": F.year("srvc_dt"),
            "prescription_month": F.month("srvc_dt"),
            "qty_dispensed": whole_number("qty_dspnsd_num"),
            "days_supply": whole_number("days_suply_num"),
            "total_cost": number("tot_rx_cst_amt"),
            "patient_pay": patient_pay,
        }
    )
    return typed_df.selectExpr(
        "*",
        "IF(total_cost > 0 AND days_supply > 0, total_cost / days_supply, 0) AS cost_per_day",
    )


def normalize_diagnoses(claims_df: DataFrame) -> DataFrame | None:
    """Unpivot a claim feed to one row per diagnosis code; None if it has no diagnosis columns."""
    return _normalize_codes(claims_df, DIAGNOSIS_COLUMN_PREFIX, "diagnosis")


def normalize_procedures(claims_df: DataFrame) -> DataFrame | None:
    """Unpivot a claim feed to one row per procedure code; None if it has no procedure columns."""
    return _normalize_codes(claims_df, PROCEDURE_COLUMN_PREFIX, "procedure")


def _standardize_claims(claims_df: DataFrame, feed: str) -> DataFrame:
    passthrough_columns = {
        PATIENT: "string",
        "clm_id": "string",
        "segment": "string",
        "prvdr_num": "string",
        "bronze_load_timestamp": "timestamp",
    }
    return claims_df.select(
        *(
            F.expr(
                name if name in claims_df.columns else f"{data_type}(NULL) AS {name}"
            )
            for name, data_type in passthrough_columns.items()
        ),
        strict_date("clm_from_dt").alias("clm_from_dt"),
        strict_date("clm_thru_dt").alias("clm_thru_dt"),
        F.lit(feed).alias("claim_type"),
        claim_payment(claims_df).alias("payment_amount"),
    )


def _normalize_codes(
    claims_df: DataFrame, prefix: str, code_type: str
) -> DataFrame | None:
    if not slot_columns(claims_df, prefix):
        log.warning(
            "No columns start with %s; there is no %s table to build", prefix, code_type
        )
        return None
    parsed_df = claims_df.withColumn("clm_from_dt", strict_date("clm_from_dt"))
    id_columns = [PATIENT, "clm_id", "clm_from_dt"]
    return unpivot_slots(
        parsed_df, prefix, id_columns, f"{code_type}_code", f"{code_type}_sequence"
    )
