"""Entry points that run each analysis on a directory of bronze ``NAME.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import (
    billing,
    diagnoses,
    medication,
    providers,
    sketches,
    stays,
    trends,
)
from claimlake.feeds import (
    CLAIM_FEEDS,
    FACILITY_FEEDS,
    FEEDS,
    PAID_FEEDS,
    SERVICE_FEEDS,
)
from claimlake.runtime import new_scratch_path
from claimlake.sources.tables import read_table, read_tables, write_table

_PATIENT_COST_FEEDS = ("beneficiary", *PAID_FEEDS)


def claims_with_carrier_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly payments, with physician claims priced from their service lines."""
    return trends.compute_quarterly_payments(read_tables(spark, data_dir, CLAIM_FEEDS))


def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per feed, with the trailing 12-month total and year-over-year ratio."""
    return trends.compute_monthly_spend(read_tables(spark, data_dir, SERVICE_FEEDS))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and payments by service month and load lag in months."""
    return trends.build_lag_triangle(read_tables(spark, data_dir, CLAIM_FEEDS))


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's daily services, with running and trailing 365-day cost."""
    return trends.build_patient_timeline(read_tables(spark, data_dir, SERVICE_FEEDS))


def inpatient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping, continued and transferred inpatient claims into episodes of care."""
    return stays.build_episodes(read_table(spark, data_dir, "inpatient"))


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day readmission rate per hospital and year."""
    return stays.compute_readmission_rates(read_table(spark, data_dir, "inpatient"))


def post_discharge_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first visit and fill after each discharge, and the cost of the next 90 days."""
    return stays.discharge_follow_up(read_tables(spark, data_dir, SERVICE_FEEDS))


def state_admission_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's observed-to-expected admission ratio, adjusted for age and gender."""
    return stays.compute_state_admission_ratios(
        read_tables(spark, data_dir, ("beneficiary", "inpatient"))
    )


def medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medication adherence (proportion of days covered) per patient and drug."""
    return medication.compute_adherence(read_table(spark, data_dir, "prescription"))


def polypharmacy_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's peak concurrent drug count and days of polypharmacy."""
    return medication.compute_polypharmacy(read_table(spark, data_dir, "prescription"))


def top_drugs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drugs by cost per year and state of residence as of the fill date."""
    tables = read_tables(spark, data_dir, ("beneficiary", "prescription"))
    return medication.rank_drugs_by_state(tables)


def patient_diagnosis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's diagnoses, with claim counts by feed and first and last seen dates."""
    return diagnoses.build_diagnosis_history(read_tables(spark, data_dir, CLAIM_FEEDS))


def top_diagnoses_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten principal diagnosis categories by cost per year and care setting."""
    return diagnoses.rank_diagnosis_categories(
        read_tables(spark, data_dir, FACILITY_FEEDS)
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of diagnosis categories that co-occur in inpatients, with their lift."""
    return diagnoses.find_comorbidity_pairs(read_table(spark, data_dir, "inpatient"))


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of diagnoses that frequently appear on the same inpatient claim."""
    return diagnoses.find_frequent_diagnosis_sets(
        read_table(spark, data_dir, "inpatient")
    )


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly claim volume, patient count, payments and high-cost share per facility."""
    return providers.build_scorecard(read_tables(spark, data_dir, FACILITY_FEEDS))


def provider_transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals into networks connected by patient transfers."""
    return providers.find_transfer_networks(read_table(spark, data_dir, "inpatient"))


def physician_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score physicians by PageRank in the patient flow graph."""
    return providers.compute_physician_pagerank(read_table(spark, data_dir, "carrier"))


def services_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims and fills dated after the patient's recorded death."""
    return billing.find_services_after_death(read_tables(spark, data_dir, FEEDS))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility services billed under more than one claim id."""
    return billing.find_duplicate_billing(read_tables(spark, data_dir, FACILITY_FEEDS))


def outpatient_during_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outpatient claims dated during one of the patient's inpatient stays."""
    return billing.visits_during_stays(read_tables(spark, data_dir, FACILITY_FEEDS))


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with outlier high payments for their principal diagnosis and care setting."""
    return billing.find_payment_outliers(read_tables(spark, data_dir, FACILITY_FEEDS))


def claims_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible stratified sample of claims, with sampling weights."""
    return billing.draw_audit_sample(read_tables(spark, data_dir, CLAIM_FEEDS), seed)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a patient sketch per feed and month, then estimate all rollups from the sketches."""
    monthly_sketches = sketches.build_patient_sketches(
        read_tables(spark, data_dir, SERVICE_FEEDS)
    )
    stored_sketches = write_table(
        monthly_sketches, new_scratch_path(spark, "patient_sketches")
    )
    return sketches.distinct_patients(stored_sketches)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of payments and drug costs per feed and year."""
    return sketches.estimate_cost_quantiles(read_tables(spark, data_dir, PAID_FEEDS))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters among each feed's patient ids, providers, physicians and drugs."""
    return sketches.estimate_frequent_keys(read_tables(spark, data_dir, SERVICE_FEEDS))
