"""Prediction of high-cost inpatient claims from their codes, provider and length of stay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import (
    DIAGNOSIS_COLUMN_PREFIX,
    HIGH_COST_THRESHOLD,
    PATIENT,
    PROCEDURE_COLUMN_PREFIX,
)
from claimlake.learning import models
from claimlake.operators.reshape import distinct_codes
from claimlake.plans.views import standardize_services

SCORING_START_DATE = date(2010, 1, 1)

# No feature depends on an amount column, so claims without a payment can also be scored.
FEATURES = {
    "log_days": "IF(days >= 1, ln(least(days, 365)), 0)",
    "length_unknown": "IF(days >= 1, 0, 1)",
    "diagnosis_count": "size(diagnoses)",
    "procedure_count": "size(procedures)",
    "has_procedure": "int(size(procedures) > 0)",
    "first_diagnosis": "get(diagnoses, 0)",
    "second_diagnosis": "get(diagnoses, 1)",
    "first_procedure": "get(procedures, 0)",
    "provider": "prvdr_num",
}


def build_claim_features(inpatient: DataFrame) -> DataFrame:
    """Build each inpatient claim's features and ``is_high_cost`` label (null without a payment)."""
    claims = standardize_services(inpatient, "inpatient").withColumns(
        {
            "days": F.expr("datediff(end_date, service_date) + 1"),
            "diagnoses": distinct_codes(inpatient, DIAGNOSIS_COLUMN_PREFIX),
            "procedures": distinct_codes(inpatient, PROCEDURE_COLUMN_PREFIX),
        }
    )
    return claims.selectExpr(
        PATIENT,
        "clm_id",
        "service_date AS clm_from_dt",
        f"payment_amount > {HIGH_COST_THRESHOLD} AS is_high_cost",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def predict_high_cost(
    inpatient: DataFrame, output_dir: str, cutoff_date: date = SCORING_START_DATE
) -> DataFrame:
    """Train on labeled claims before ``cutoff_date`` and add a ``probability`` to later claims."""
    claims = build_claim_features(inpatient)
    is_holdout = F.col("clm_from_dt") >= cutoff_date
    train_df = claims.filter(~is_holdout).dropna(subset="is_high_cost")
    model = models.fit_classifier(
        train_df, FEATURES, "is_high_cost", output_dir, penalty=0.7
    )
    scored = models.with_probability(
        model, claims.filter(is_holdout), "probability"
    ).drop(*FEATURES)
    models.report_metrics(
        models.evaluate_classifier(scored, "is_high_cost", "probability"), output_dir
    )
    return scored
