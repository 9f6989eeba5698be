"""Predict the risk of hospital readmission within 30 days of discharge."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.analytics.stays import READMISSION_DAYS, flag_readmissions
from claimlake.feeds import (
    DIAGNOSIS_COLUMN_PREFIX,
    PATIENT,
    PROCEDURE_COLUMN_PREFIX,
    Tables,
)
from claimlake.functions.demographics import chronic_condition_count
from claimlake.learning import models
from claimlake.operators.reshape import distinct_codes
from claimlake.operators.skew import find_hot_keys
from claimlake.plans.views import (
    valid_inpatient_claims,
    patient_attribute_history,
    join_patient_attributes_as_of,
)
from claimlake.runtime import materialize, required_task_count

SCORING_START_DATE = date(2010, 1, 1)

# Every feature is known as of the discharge date, which avoids data leakage.
FEATURES = {
    "log_days": "ln(least(datediff(end_date, service_date) + 1, 365))",
    "diagnosis_count": "diagnoses",
    "procedure_count": "procedures",
    "log_admissions_in_year": "log1p(admissions_in_year)",
    "log_admissions_in_month": "log1p(admissions_in_month)",
    "chronic_condition_count": "coalesce(conditions, 0)",
    "patient_unknown": "int(conditions IS NULL)",
}


def build_stay_features(bronze: Tables) -> DataFrame:
    """Return one row per distinct stay, with its features and the ``readmitted`` label."""
    inpatient = bronze["inpatient"]
    beneficiary = bronze["beneficiary"]
    stays = materialize(
        valid_inpatient_claims(inpatient)
        .groupBy(PATIENT, "service_date", "end_date")
        .agg(
            F.max(F.size(distinct_codes(inpatient, DIAGNOSIS_COLUMN_PREFIX))).alias(
                "diagnoses"
            ),
            F.max(F.size(distinct_codes(inpatient, PROCEDURE_COLUMN_PREFIX))).alias(
                "procedures"
            ),
        )
    )

    def prior_admissions_sql(days: int) -> str:
        frame = f"RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
        return f"count(*) OVER (PARTITION BY {PATIENT} ORDER BY service_date {frame})"

    admission_dates = stays.select(PATIENT, "service_date").distinct()
    prior_admissions = admission_dates.selectExpr(
        "*",
        f"{prior_admissions_sql(365)} AS admissions_in_year",
        f"{prior_admissions_sql(30)} AS admissions_in_month",
    )
    hot_keys = find_hot_keys(stays, [PATIENT], required_task_count(stays))
    attributes = {"conditions": chronic_condition_count(beneficiary.columns)}
    history = patient_attribute_history(beneficiary, attributes)
    enriched = join_patient_attributes_as_of(
        flag_readmissions(stays, hot_keys), history, "end_date", hot_keys
    )
    return enriched.join(prior_admissions, [PATIENT, "service_date"]).selectExpr(
        PATIENT,
        "service_date AS admission_date",
        "end_date AS discharge_date",
        "readmitted",
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
    )


def predict_readmission(
    bronze: Tables, target: str, scoring_start: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the readmission ``risk`` of each stay discharged on or after ``scoring_start``.

    The model is trained only on stays whose 30-day readmission window closed before that date.
    """
    stays = materialize(build_stay_features(bronze))
    training_cutoff = scoring_start - timedelta(days=READMISSION_DAYS + 1)
    training_df = stays.filter(F.col("discharge_date") < training_cutoff)
    model = models.fit_classifier(
        training_df, FEATURES, "readmitted", target, penalty=4.0
    )
    scoring_df = stays.filter(F.col("discharge_date") >= scoring_start)
    predictions = models.with_probability(model, scoring_df, "risk").drop(*FEATURES)
    models.report_metrics(
        models.evaluate_classifier(predictions, "readmitted", "risk"), target
    )
    return predictions
