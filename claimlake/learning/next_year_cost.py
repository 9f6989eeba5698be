"""Prediction of each patient's next-year cost from chronic conditions and care utilization."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import PATIENT, SERVICE_FEEDS, Tables
from claimlake.functions import money
from claimlake.learning import models
from claimlake.operators.reshape import union_by_name
from claimlake.plans.views import current_patients, union_services
from claimlake.runtime import materialize

PREDICTED_YEAR = 2010

# Features for patients who were enrolled and alive at the start of the year. For other patients
# these are 0, and the had_died or is_new flag gives the reason.
_LIVING_PATIENT_FEATURES = {
    "conditions": "chronic_condition_count",
    "log_conditions": "log1p(chronic_condition_count)",
    "log_prior_cost": "log1p(greatest(prior_cost, 0))",
    **{f"log_{feed}": f"log1p({feed})" for feed in SERVICE_FEEDS},
    "had_fills": "int(prescription > 0)",
    "log_services": f"log1p({' + '.join(SERVICE_FEEDS)})",
    "log_recent_fills": "log1p(recent_fills)",
}
FEATURES = {
    **{
        name: f"IF(NOT is_deceased, coalesce({expr}, 0), 0)"
        for name, expr in _LIVING_PATIENT_FEATURES.items()
    },
    "had_died": "int(is_deceased <=> true)",
    "is_new": "int(is_deceased IS NULL)",
}

# Cap on the predicted log cost, which keeps predictions finite for extreme outliers.
_MAX_LOG_COST = 40


def compute_yearly_utilization(bronze: Tables) -> DataFrame:
    """Aggregate cost, row counts per feed and Q4 fills by patient ID and service ``year``."""
    return (
        union_services(bronze, SERVICE_FEEDS)
        .groupBy(PATIENT, F.expr("year(service_date) AS year"))
        .agg(
            F.expr(money.total("payment_amount")).alias("cost"),
            *(F.expr(f"count_if(feed = '{feed}') AS {feed}") for feed in SERVICE_FEEDS),
            F.expr(
                "count_if(feed = 'prescription' AND month(service_date) > 9) AS recent_fills"
            ),
        )
    )


def build_patient_features(
    beneficiary: DataFrame, utilization: DataFrame, year: int
) -> DataFrame:
    """Build each patient's features as of the start of ``year``, with its ``actual_cost``."""
    latest_snapshots = current_patients(
        beneficiary.filter(f"bronze_load_date < DATE '{year:d}-01-01'")
    )
    prior_utilization = utilization.filter(f"year = {year - 1:d}").withColumnRenamed(
        "cost", "prior_cost"
    )
    actual_costs = utilization.filter(f"year = {year:d}").selectExpr(
        PATIENT, "cost AS actual_cost"
    )
    patients = beneficiary.select(PATIENT).dropna().distinct()
    for df in (latest_snapshots, prior_utilization, actual_costs):
        patients = patients.join(df, PATIENT, "left")
    return patients.selectExpr(
        PATIENT,
        "coalesce(prior_cost, 0) AS prior_cost",
        "coalesce(actual_cost, 0) AS actual_cost",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def predict_next_year_cost(
    bronze: Tables, output_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Compute each patient's ``predicted_cost`` for ``year``, using only data from earlier years.

    The model is trained to predict log cost in ``year - 1`` from the features of ``year - 2``,
    and is then applied to the features of ``year - 1``.
    """
    beneficiary = bronze["beneficiary"]
    utilization = materialize(compute_yearly_utilization(bronze))
    enrolled = beneficiary.filter(f"bronze_load_date < DATE '{year:d}-01-01'")
    examples = build_patient_features(enrolled, utilization, year - 1).selectExpr(
        *FEATURES, f"{_log_cost('actual_cost')} AS label"
    )
    # Deceased patients are known to have zero cost; this row keeps the fit defined on empty data.
    pseudo_example = beneficiary.sparkSession.sql("SELECT 1 AS had_died")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(regParam=0.02, solver="normal"),
    ]
    train_df = materialize(union_by_name([examples, pseudo_example]).fillna(0))
    model = models.fit_and_save(Pipeline(stages=stages), train_df, output_dir)
    scored = materialize(
        model.transform(
            build_patient_features(beneficiary, utilization, year)
        ).selectExpr(
            PATIENT,
            "prior_cost",
            "actual_cost",
            f"expm1(least(greatest(prediction, 0), {_MAX_LOG_COST})) AS predicted_cost",
        )
    )
    models.report_metrics(evaluate_predictions(scored), output_dir)
    return scored


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute the RMSLE of the model and two baselines: prior-year cost and the best constant."""
    log_actual = _log_cost("actual_cost")
    return scored.selectExpr(
        "count(*) AS held_out_rows",
        f"sqrt(avg(pow({_log_cost('predicted_cost')} - {log_actual}, 2))) AS model_error",
        f"sqrt(avg(pow({_log_cost('prior_cost')} - {log_actual}, 2))) AS prior_cost_error",
        f"stddev_pop({log_actual}) AS constant_error",
    )


def _log_cost(cost_col: str) -> str:
    return f"log1p(greatest({cost_col}, 0))"
