"""The gold layer: a star schema of four dimensions and three facts.

Surrogate keys are computed rather than looked up, so every table is built directly from silver
and all seven can be built in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.feeds import PATIENT, Tables
from claimlake.functions import keys, money
from claimlake.operators.asof import join_as_of
from claimlake.operators.history import VALIDITY_COLUMNS
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import HotKeys, repartition_by_keys, find_hot_keys
from claimlake.plans.layers import publish_tables
from claimlake.plans.silver import empty_silver_table
from claimlake.runtime import scale_read_partitions, required_task_count
from claimlake.sources import catalog

log = logging.getLogger(__name__)

DATABASE = "claims_gold"

# Columns that fact rows retain from the patient history join, besides the version number.
LINK_COLUMNS = ("service_date", "version_start_date")


def dim_patient(beneficiary_clean: DataFrame) -> DataFrame:
    """Build the SCD2 patient dimension with patient and version keys, dropping null patient IDs."""
    return beneficiary_clean.dropna(subset=PATIENT).select(
        PATIENT,
        "patient_version",
        keys.patient_key(),
        keys.patient_version_key(),
        "gender",
        "race",
        "bene_birth_dt",
        "bene_death_dt",
        "age",
        "chronic_condition_count",
        "sp_state_code",
        *VALIDITY_COLUMNS,
    )


def dim_provider(claims_unified: DataFrame) -> DataFrame:
    """Build the provider dimension with each facility's claim counts and claim date range."""
    return (
        claims_unified.filter("prvdr_num != ''")
        .groupBy("prvdr_num")
        .agg(
            keys.provider_key(),
            F.expr("count(*) AS claim_count"),
            F.expr("count_if(claim_type = 'inpatient') AS inpatient_count"),
            F.expr("min(clm_from_dt) AS first_claim_date"),
            F.expr("max(clm_from_dt) AS last_claim_date"),
        )
    )


def dim_diagnosis(diagnosis_normalized: DataFrame) -> DataFrame:
    """Build the diagnosis dimension with each code's category and distinct claim count."""
    return diagnosis_normalized.groupBy("diagnosis_code").agg(
        keys.diagnosis_key(),
        keys.diagnosis_category("diagnosis_code"),
        F.expr("count(DISTINCT clm_id) AS claim_count"),
    )


def dim_date(claims_unified: DataFrame, prescriptions_clean: DataFrame) -> DataFrame:
    """Build the date dimension, from the earliest to the latest claim or prescription date."""
    claim_date_ranges = claims_unified.selectExpr(
        "least(clm_from_dt, clm_thru_dt) AS first_day",
        "greatest(clm_from_dt, clm_thru_dt) AS last_day",
    )
    date_ranges = claim_date_ranges.union(
        prescriptions_clean.select("srvc_dt", "srvc_dt")
    )
    dates = date_ranges.selectExpr(
        "explode(sequence(min(first_day), max(last_day))) AS calendar_date"
    )
    return dates.select(keys.date_key("calendar_date"), "calendar_date").selectExpr(
        "*",
        "year(calendar_date) AS calendar_year",
        "quarter(calendar_date) AS calendar_quarter",
        "month(calendar_date) AS calendar_month",
        "day(calendar_date) AS day_of_month",
        "weekday(calendar_date) + 1 AS iso_weekday",
        "weekday(calendar_date) >= 5 AS is_weekend",
    )


def build_version_intervals(snapshots: DataFrame) -> DataFrame:
    """Return the ``patient_version`` valid from each of a patient's load dates until the next.

    Every snapshot is a version, so the version number is the running count of snapshots.
    """
    window_spec = f"OVER (PARTITION BY {PATIENT} ORDER BY bronze_load_date)"
    daily_counts = snapshots.groupBy(PATIENT, "bronze_load_date").count()
    return repartition_by_keys(
        daily_counts, [PATIENT], required_task_count(snapshots)
    ).selectExpr(
        PATIENT,
        "bronze_load_date AS valid_from",
        f"lead(bronze_load_date) {window_spec} AS valid_until",
        f"int(sum(count) {window_spec}) AS patient_version",
        "bronze_load_date AS version_start_date",
    )


def link_patient_version(
    services: DataFrame,
    snapshots: DataFrame,
    hot: HotKeys | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Add the ``patient_version`` valid on each ``service_date``, and its ``version_start_date``.

    Both columns are null before a patient's first snapshot. Pass ``spans`` to reuse the result of
    ``build_version_intervals`` across several tables.
    """
    spans = build_version_intervals(snapshots) if spans is None else spans
    return join_as_of(services, spans, PATIENT, "service_date", hot)


def fact_claims(
    claims_unified: DataFrame,
    beneficiary_clean: DataFrame,
    hot: HotKeys | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Build the claims fact with provider, date and patient keys and the as-of patient version."""
    services = claims_unified.withColumnRenamed("clm_from_dt", "service_date")
    return link_patient_version(services, beneficiary_clean, hot, spans).select(
        "claim_type",
        "clm_id",
        "segment",
        PATIENT,
        keys.patient_key(),
        "patient_version",
        "prvdr_num",
        keys.provider_key(),
        keys.date_key("service_date"),
        "claim_year",
        F.expr("quarter(service_date) AS claim_quarter"),
        "claim_duration_days",
        "payment_amount",
        "is_high_cost",
        *LINK_COLUMNS,
    )


def fact_prescriptions(
    prescriptions_clean: DataFrame,
    beneficiary_clean: DataFrame,
    hot: HotKeys | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Build the prescriptions fact with patient and date keys and the as-of patient version."""
    measures = (
        "prescription_year",
        "prescription_month",
        "qty_dispensed",
        "days_supply",
        "total_cost",
        "patient_pay",
        "cost_per_day",
    )
    services = prescriptions_clean.selectExpr(
        "pde_id", PATIENT, "prod_srvc_id", "srvc_dt AS service_date", *measures
    )
    return link_patient_version(services, beneficiary_clean, hot, spans).select(
        "pde_id",
        PATIENT,
        keys.patient_key(),
        "patient_version",
        "prod_srvc_id",
        keys.date_key("service_date"),
        *measures,
        *LINK_COLUMNS,
    )


def patient_activity(
    snapshots: DataFrame, claims_unified: DataFrame, prescriptions_clean: DataFrame
) -> DataFrame:
    """Aggregate counts and exact costs per patient ID, marking IDs with a snapshot ``enrolled``.

    The three inputs are unioned and aggregated instead of joined, so partial aggregation reduces
    a skewed placeholder ID to one row per task before the only shuffle.
    """
    combined = union_by_name(
        [
            snapshots.selectExpr(PATIENT, "true AS is_snapshot"),
            claims_unified.selectExpr(PATIENT, "true AS is_claim", "payment_amount"),
            prescriptions_clean.selectExpr(PATIENT, "true AS is_fill", "total_cost"),
        ]
    )
    return (
        combined.dropna(subset=PATIENT)
        .groupBy(PATIENT)
        .agg(
            F.expr("count(is_snapshot) > 0 AS enrolled"),
            F.expr("count(is_claim) AS claim_count"),
            F.expr(money.total_or_zero("payment_amount")).alias("claim_cost"),
            F.expr("count(is_fill) AS prescription_count"),
            F.expr(money.total_or_zero("total_cost")).alias("prescription_cost"),
        )
    )


def merge_activity(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two partial ``patient_activity`` aggregates into one."""
    return (
        earlier.unionByName(later)
        .groupBy(PATIENT)
        .agg(
            F.expr("any(enrolled) AS enrolled"),
            F.expr("sum(claim_count) AS claim_count"),
            F.expr(money.total("claim_cost")).alias("claim_cost"),
            F.expr("sum(prescription_count) AS prescription_count"),
            F.expr(money.total("prescription_cost")).alias("prescription_cost"),
        )
    )


def summarize_activity(activity: DataFrame) -> DataFrame:
    """Filter activity to enrolled patients and project it to the ``patient_summary`` schema."""
    enrolled = activity.filter("enrolled").select("*", keys.patient_key())
    return enrolled.selectExpr(
        PATIENT,
        "patient_key",
        "claim_count",
        "claim_cost",
        "prescription_count",
        "prescription_cost",
        f"{money.sum_row_amounts('claim_cost', 'prescription_cost')} AS total_healthcare_cost",
    )


def patient_summary(
    beneficiary_clean: DataFrame,
    claims_unified: DataFrame,
    prescriptions_clean: DataFrame,
) -> DataFrame:
    """Return claim and prescription counts and costs per enrolled patient (0 if no activity)."""
    activity = patient_activity(beneficiary_clean, claims_unified, prescriptions_clean)
    return summarize_activity(activity)


# Maps each gold table to its builder function and silver input tables.
TABLE_BUILDERS = {
    "dim_patient": (dim_patient, ("beneficiary_clean",)),
    "dim_provider": (dim_provider, ("claims_unified",)),
    "dim_diagnosis": (dim_diagnosis, ("diagnosis_normalized",)),
    "dim_date": (dim_date, ("claims_unified", "prescriptions_clean")),
    "fact_claims": (fact_claims, ("claims_unified", "beneficiary_clean")),
    "fact_prescriptions": (
        fact_prescriptions,
        ("prescriptions_clean", "beneficiary_clean"),
    ),
    "patient_summary": (
        patient_summary,
        ("beneficiary_clean", "claims_unified", "prescriptions_clean"),
    ),
}
TABLES = tuple(TABLE_BUILDERS)

# Fact tables that are joined to the patient history, and so need the hot keys to handle skew.
VERSION_LINKED_TABLES = ("fact_claims", "fact_prescriptions")

# The monetary amount column of each fact table.
AMOUNT_COLUMNS = {
    "fact_claims": "payment_amount",
    "fact_prescriptions": "total_cost",
    "patient_summary": "total_healthcare_cost",
}


def compute_table_totals(tables: Tables) -> DataFrame:
    """Compute ``row_count`` per table, plus ``total_amount`` and ``version_sum`` if applicable."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        amount_expr = (
            money.total_or_zero(AMOUNT_COLUMNS[name])
            if name in AMOUNT_COLUMNS
            else "double(NULL)"
        )
        is_versioned = name in TABLES and "patient_version" in df.columns
        version_sum_expr = (
            "coalesce(sum(patient_version), 0)" if is_versioned else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{amount_expr} AS total_amount",
            f"{version_sum_expr} AS version_sum",
        )

    return union_by_name(compute_totals(name, df) for name, df in tables.items())


def required_silver_tables(tables: Sequence[str]) -> list[str]:
    """Return the silver tables that the given gold tables depend on."""
    return list(
        dict.fromkeys(source for name in tables for source in TABLE_BUILDERS[name][1])
    )


def run_gold(
    spark: SparkSession, silver_database: str, target: str, *, database: str = DATABASE
) -> Tables:
    """Rebuild the star schema in ``target`` from a silver database, and register it."""
    silver = catalog.load_tables(spark, silver_database, required_silver_tables(TABLES))
    if not silver:
        raise ValueError(f"Database {silver_database} has no silver tables")
    return write_gold(spark, silver, target, database=database)


def write_gold(
    spark: SparkSession,
    silver: Tables,
    target: str,
    *,
    database: str | None = None,
    tables: Sequence[str] = TABLES,
) -> Tables:
    """Write gold ``tables`` and return them as written, treating missing silver tables as empty."""
    inputs = dict(silver)
    for name in required_silver_tables(tables):
        if name not in inputs:
            log.warning("Silver table %s is absent; building gold without it", name)
            inputs[name] = empty_silver_table(spark, name)
    join_key_dfs = [
        inputs[TABLE_BUILDERS[name][1][0]].select(PATIENT)
        for name in tables
        if name in VERSION_LINKED_TABLES
    ]
    patient_ids = union_by_name(join_key_dfs) if join_key_dfs else None
    hot_keys = (
        find_hot_keys(patient_ids, [PATIENT], required_task_count(patient_ids))
        if join_key_dfs
        else None
    )

    def build_table(name: str) -> DataFrame:
        builder, sources = TABLE_BUILDERS[name]
        return builder(
            *(inputs[source] for source in sources),
            *([hot_keys] if name in VERSION_LINKED_TABLES else []),
        )

    with scale_read_partitions(spark, hot_keys.tasks if join_key_dfs else 1):
        return publish_tables(spark, build_table, tables, target, database)
