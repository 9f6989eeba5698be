"""Cluster patients by chronic condition count and service utilization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import PATIENT, SERVICE_FEEDS, Tables
from claimlake.plans.views import current_patients, union_services
from claimlake.runtime import run_in_parallel, materialize
from claimlake.sources.tables import save

COUNT_COLUMNS = (
    "chronic_condition_count",
    *(f"{feed}_count" for feed in SERVICE_FEEDS),
)


def patient_counts(bronze: Tables) -> DataFrame:
    """Return each patient's chronic condition count and row count per service feed."""
    utilization = (
        union_services(bronze, SERVICE_FEEDS)
        .groupBy(PATIENT)
        .agg(
            *(
                F.expr(f"count_if(feed = '{feed}') AS {feed}_count")
                for feed in SERVICE_FEEDS
            )
        )
    )
    patients = current_patients(bronze["beneficiary"]).join(
        utilization, PATIENT, "left"
    )
    return patients.select(PATIENT, *COUNT_COLUMNS).fillna(0)


def segment_patients(
    bronze: Tables, target: str, num_segments: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each patient a ``segment_id`` using k-means on standardized log counts.

    Patients with identical counts are collapsed into one weighted point, so k-means iterates over
    far fewer rows than there are patients. The lowest-cost model of ``num_runs`` runs is used.
    Each segment's size, centroid and mean counts are written to ``target/segments``.
    """
    patients = materialize(patient_counts(bronze))
    features_df = patients.withColumn("point", _standardize_log_counts(patients))
    features_df = features_df.withColumn("features", array_to_vector("point"))
    weighted_points = materialize(
        features_df.groupBy("features").agg(F.expr("double(count(*)) AS weight"))
    )
    if weighted_points.isEmpty():
        assignments = features_df.withColumn("segment_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_segments,
            weightCol="weight",
            predictionCol="segment_id",
            maxIter=50,
            tol=5e-3,
        )
        fitted_models = run_in_parallel(
            patients.sparkSession,
            lambda run: kmeans.fit(weighted_points, {kmeans.seed: seed + run}),
            range(num_runs),
        )
        best_model = min(
            fitted_models.values(), key=lambda model: model.summary.trainingCost
        )
        assignments = best_model.transform(features_df)
    centroid_sql = ", ".join(f"avg(point[{dim}])" for dim in range(len(COUNT_COLUMNS)))
    segment_stats = assignments.groupBy("segment_id").agg(
        F.expr("count(*) AS patient_count"),
        F.expr(f"array({centroid_sql}) AS centre"),
        *(F.expr(f"avg({column}) AS mean_{column}") for column in COUNT_COLUMNS),
    )
    save(segment_stats, f"{target}/segments")
    return assignments.select(PATIENT, *COUNT_COLUMNS, "segment_id")


def _standardize_log_counts(patients: DataFrame) -> Column:
    """Return the log counts scaled to zero mean and unit variance. Constant columns become 0."""
    stats = patients.selectExpr(
        *(
            f"struct(avg(log1p({column})), stddev_pop(log1p({column})))"
            for column in COUNT_COLUMNS
        )
    ).first()
    z_scores = (
        f"(log1p({column}) - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for column, (mean, stddev) in zip(COUNT_COLUMNS, stats, strict=True)
    )
    return F.expr(f"array({', '.join(z_scores)})")
