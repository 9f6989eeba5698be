"""Inpatient analytics: episodes, readmissions, post-discharge follow-up and admissions by state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import PATIENT, SERVICE_FEEDS, STUDY_END, Tables
from claimlake.functions import money
from claimlake.functions.demographics import age_band
from claimlake.operators.asof import aggregate_as_of
from claimlake.operators.intervals import merge_spans
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import HotKeys, find_hot_keys
from claimlake.plans.views import (
    TOTAL_PAID,
    current_patients,
    standardize_services,
    valid_inpatient_claims,
    union_services,
)

# Post-discharge windows, in days, for readmissions, the first visit and follow-up cost.
READMISSION_DAYS = 30
PROMPT_VISIT_DAYS = 14
FOLLOW_UP_DAYS = 90


def build_episodes(inpatient: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or adjacent inpatient claims into episodes."""
    spans = (
        valid_inpatient_claims(inpatient)
        .groupBy(PATIENT, F.expr("service_date AS first_day"), "prvdr_num")
        .agg(
            F.expr("max(end_date) AS last_day"),
            F.expr("count(*) AS claims"),
            F.expr(f"{TOTAL_PAID} AS amount"),
        )
    )
    return (
        spans.join(merge_spans(spans, [PATIENT]), [PATIENT, "first_day"])
        .groupBy(PATIENT, F.expr("run_start AS episode_start"))
        .agg(
            F.expr("max(last_day) AS episode_end"),
            F.expr("datediff(max(last_day), run_start) + 1 AS episode_days"),
            F.expr("sum(claims) AS claim_count"),
            F.expr("count(DISTINCT nullif(prvdr_num, '')) AS provider_count"),
            F.expr(money.total("amount")).alias("total_payment"),
        )
    )


def flag_readmissions(stays: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Add ``readmitted``: whether the patient is admitted again 1 to 30 days after discharge.

    A stay runs from ``service_date`` to ``end_date``. An admission on the discharge date is
    a transfer and does not count.
    """
    start_dates = stays.select(PATIENT, "service_date").distinct()
    admissions = start_dates.selectExpr(
        PATIENT, "service_date AS end_date", "service_date AS admitted"
    )
    forward_aggs = {"next_admission": F.min("admitted")}
    with_next_admission = aggregate_as_of(
        stays, admissions, PATIENT, "end_date", later=forward_aggs, hot=hot_keys
    )
    return with_next_admission.selectExpr(
        "* EXCEPT (next_admission)",
        f"coalesce(datediff(next_admission, end_date) <= {READMISSION_DAYS}, false) AS readmitted",
    )


def compute_readmission_rates(inpatient: DataFrame) -> DataFrame:
    """Compute the readmission rate of distinct stays per hospital and discharge year."""
    stays = valid_inpatient_claims(inpatient).select(
        PATIENT, "prvdr_num", "service_date", "end_date"
    )
    return (
        flag_readmissions(stays.distinct(), find_hot_keys(inpatient, [PATIENT]))
        .groupBy("prvdr_num", F.expr("year(end_date) AS discharge_year"))
        .agg(
            F.expr("count(*) AS stay_count"),
            F.expr("count_if(readmitted) AS readmitted_count"),
        )
        .selectExpr("*", "readmitted_count / stay_count AS readmission_rate")
    )


def discharge_follow_up(bronze: Tables) -> DataFrame:
    """Return the next visit, next fill and 90-day follow-up cost per patient and discharge date."""
    discharges = standardize_services(bronze["inpatient"], "inpatient").selectExpr(
        PATIENT, "end_date AS service_date"
    )
    daily_activity = (
        union_by_name([union_services(bronze, SERVICE_FEEDS), discharges])
        .groupBy(PATIENT, "service_date")
        .agg(
            F.expr("any(feed IS NULL) AS has_discharge"),
            F.expr("any(feed IN ('outpatient', 'carrier')) AS has_visit"),
            F.expr("any(feed = 'prescription') AS has_fill"),
            F.expr("count(feed) AS services"),
            F.expr(f"{TOTAL_PAID} AS amount"),
        )
        .dropna(subset=[PATIENT, "service_date"])
        .selectExpr("*", "unix_date(service_date) AS day")
    )
    # Sort descending so that later dates fall in PRECEDING frames, which take a single pass.
    desc_window = f"PARTITION BY {PATIENT} ORDER BY day DESC"
    future_window = f"{desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    follow_up_window = (
        f"{desc_window} RANGE BETWEEN {FOLLOW_UP_DAYS} PRECEDING AND 1 PRECEDING"
    )
    with_follow_up = daily_activity.selectExpr(
        "*",
        f"min(IF(has_visit, service_date, NULL)) OVER ({future_window}) AS next_visit_date",
        f"min(IF(has_fill, service_date, NULL)) OVER ({future_window}) AS next_fill_date",
        f"sum(services) OVER ({follow_up_window}) AS later_services",
        f"{money.total_or_zero('amount', follow_up_window)} AS later_amount",
    )
    has_prompt_visit = f"datediff(next_visit_date, service_date) <= {PROMPT_VISIT_DAYS}"
    return with_follow_up.filter("has_discharge").selectExpr(
        PATIENT,
        "service_date AS discharge_date",
        "next_visit_date",
        "next_fill_date",
        f"coalesce({has_prompt_visit}, false) AS seen_within_{PROMPT_VISIT_DAYS}_days",
        f"coalesce(later_services, 0) AS services_{FOLLOW_UP_DAYS}_days",
        f"later_amount AS cost_{FOLLOW_UP_DAYS}_days",
    )


def compute_state_admission_ratios(
    bronze: Tables, as_of: date = STUDY_END
) -> DataFrame:
    """Compute each state's observed-to-expected admission ratio, adjusted for gender and age."""
    admissions = (
        standardize_services(bronze["inpatient"], "inpatient")
        .groupBy(PATIENT)
        .agg(F.expr("count(DISTINCT service_date) AS admissions"))
    )
    strata = (
        current_patients(bronze["beneficiary"], as_of)
        .join(admissions, PATIENT, "left")
        .groupBy("sp_state_code", "gender", age_band("age").alias("age_band"))
        .agg(
            F.expr("count(*) AS patients"),
            F.expr("coalesce(sum(admissions), 0) AS observed"),
        )
    )
    peer_window = "OVER (PARTITION BY gender, age_band)"
    return (
        strata.selectExpr(
            "*",
            f"sum(observed) {peer_window} / sum(patients) {peer_window} AS peer_rate",
        )
        .groupBy("sp_state_code")
        .agg(
            F.expr("sum(patients) AS patient_count"),
            F.expr("sum(observed) AS observed_admissions"),
            F.expr("sum(patients * peer_rate) AS expected_admissions"),
        )
        .selectExpr(
            "*",
            "try_divide(observed_admissions, expected_admissions) AS admission_ratio",
        )
    )
