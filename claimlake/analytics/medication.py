"""Prescription analytics: medication adherence, polypharmacy and top drugs by cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import PATIENT, Tables
from claimlake.functions.parsing import whole_number
from claimlake.operators.intervals import sweep_spans
from claimlake.operators.ranking import top_per_group
from claimlake.operators.skew import find_hot_keys
from claimlake.plans.views import (
    TOTAL_PAID,
    standardize_services,
    patient_attribute_history,
    join_patient_attributes_as_of,
)
from claimlake.runtime import required_task_count

# The maximum plausible days of supply, the percentage of days covered that counts as adherent,
# and the number of concurrent drugs that counts as polypharmacy.
MAX_SUPPLY_DAYS = 365
ADHERENCE_THRESHOLD_PERCENT = 80
POLYPHARMACY_MIN_DRUGS = 5


def compute_drug_coverage(prescription: DataFrame) -> DataFrame:
    """Compute coverage intervals per patient and drug with a sweep over their fills.

    A fill covers its days of supply starting on the fill date; early refills are not shifted.
    """
    last_day = (
        f"IF(supply BETWEEN 1 AND {MAX_SUPPLY_DAYS}, service_date + supply - 1, NULL)"
    )
    spans = (
        standardize_services(prescription, "prescription")
        .filter(f"{PATIENT} IS NOT NULL AND prod_srvc_id != ''")
        .withColumn("supply", whole_number("days_suply_num"))
        .selectExpr("*", "service_date AS first_day", f"{last_day} AS last_day")
    )
    return sweep_spans(spans, [PATIENT, "prod_srvc_id"])


def compute_adherence(prescription: DataFrame) -> DataFrame:
    """Compute the proportion of days covered (PDC) and longest gap per patient and refilled drug."""
    coverage_stats = (
        compute_drug_coverage(prescription)
        .groupBy(PATIENT, "prod_srvc_id")
        .agg(
            F.expr("count(*) AS fill_days"),
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
            F.expr(
                "sum(greatest(datediff(last_day, new_from) + 1, 0)) AS covered_days"
            ),
            F.expr("max(gap_days) AS longest_gap"),
        )
    )
    period_days = "(datediff(last_day, first_day) + 1L)"
    return coverage_stats.filter("fill_days >= 2").selectExpr(
        "* EXCEPT (longest_gap)",
        f"covered_days / {period_days} AS proportion_covered",
        "longest_gap",
        f"100 * covered_days >= {ADHERENCE_THRESHOLD_PERCENT} * {period_days} AS is_adherent",
    )


def compute_polypharmacy(prescription: DataFrame) -> DataFrame:
    """Compute each patient's peak concurrent drug count and days on any drug and on five or more."""
    daily_deltas = (
        compute_drug_coverage(prescription)
        .filter("new_from <= last_day")
        .selectExpr(PATIENT, "stack(2, new_from, 1, last_day + 1, -1) AS (day, step)")
        .groupBy(PATIENT, "day")
        .agg(F.expr("sum(step) AS step"))
    )
    patient_window = f"OVER (PARTITION BY {PATIENT} ORDER BY day)"
    drug_counts = daily_deltas.selectExpr(
        PATIENT,
        "day",
        f"sum(step) {patient_window} AS drugs",
        f"datediff(lead(day) {patient_window}, day) AS days",
    )
    return drug_counts.groupBy(PATIENT).agg(
        F.expr("int(max(drugs)) AS peak_drugs"),
        F.expr("min(struct(-drugs, day)).day AS peak_date"),
        F.expr("sum(IF(drugs >= 1, days, 0)) AS days_on_any"),
        F.expr(f"sum(IF(drugs >= {POLYPHARMACY_MIN_DRUGS}, days, 0)) AS days_on_five"),
    )


def rank_drugs_by_state(bronze: Tables, top_n: int = 10) -> DataFrame:
    """Return the top drugs by cost per year and patient state of residence as of the fill date."""
    fills = (
        standardize_services(bronze["prescription"], "prescription")
        .filter("service_date IS NOT NULL AND prod_srvc_id != ''")
        .select(PATIENT, "service_date", "prod_srvc_id", "payment_amount")
    )
    state_history = patient_attribute_history(
        bronze["beneficiary"], {"sp_state_code": F.col("sp_state_code")}
    )
    hot_keys = find_hot_keys(
        bronze["prescription"], [PATIENT], required_task_count(bronze["prescription"])
    )
    drug_totals = (
        join_patient_attributes_as_of(fills, state_history, hot=hot_keys)
        .groupBy(
            "sp_state_code",
            F.expr("year(service_date) AS prescription_year"),
            "prod_srvc_id",
        )
        .agg(
            F.expr("count(*) AS fill_count"),
            F.expr(f"count(DISTINCT {PATIENT}) AS patient_count"),
            F.expr(f"{TOTAL_PAID} AS amount"),
        )
    )
    group_keys = ["sp_state_code", "prescription_year"]
    return top_per_group(
        drug_totals, group_keys, [F.desc("amount"), "prod_srvc_id"], top_n
    ).selectExpr(
        *group_keys,
        "position",
        "prod_srvc_id",
        "fill_count",
        "patient_count",
        "amount AS total_cost",
    )
