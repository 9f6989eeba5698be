"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.duckdb_sql import load_sql_statements
from claimlake.feeds import FEEDS, PATIENT
from claimlake.learning import (
    anomalies,
    high_cost,
    models,
    next_year_cost,
    queries,
    readmission,
)
from claimlake.learning.segments import COUNT_COLUMNS, segment_patients
from claimlake.sources.tables import read_tables
from tests.comparing import assert_same_rows, run_sql

# Maps each query to the reference SQL statement for its columns that are not model estimates.
FACT_TABLE_BY_QUERY = {
    queries.learn_high_cost_claim: "scored_claims",
    queries.learn_readmission_risk: "scored_stays",
    queries.learn_next_year_cost: "yearly_costs",
    queries.learn_patient_segments: "patient_counts",
    queries.learn_provider_anomalies: "facility_volumes",
}


@pytest.fixture(scope="module")
def bronze(spark, sample_dir):
    return read_tables(spark, sample_dir, FEEDS)


def read_quality_metrics(spark, output_dir):
    return spark.read.parquet(str(output_dir / "quality")).first()


def assert_classifier_quality(scored, label_col, score_col, min_auc, reported_metrics):
    labeled = scored.dropna(subset=label_col).toPandas()
    labels = labeled[label_col].to_numpy(bool)
    scores = labeled[score_col].to_numpy()
    auc = (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2
    assert auc >= min_auc
    assert abs(scores.mean() - labels.mean()) <= 0.1
    assert reported_metrics.roc_auc == pytest.approx(auc, abs=1e-3)
    assert reported_metrics.held_out_rows == len(labeled)


@pytest.mark.parametrize("query", FACT_TABLE_BY_QUERY)
def test_estimates_are_finite_for_all_dirty_rows(spark, dirty_dir, query):
    result = query(spark, dirty_dir)
    expected = run_sql(
        dirty_dir, load_sql_statements(queries)[FACT_TABLE_BY_QUERY[query]]
    )
    assert_same_rows(result.select(*expected[0]), expected)
    estimates = result.drop(*expected[0], "top_signal").toPandas().to_numpy(float)
    assert np.isfinite(estimates).all()


def test_high_cost_classifier_meets_min_auc_without_target_leakage(
    spark, bronze, tmp_path
):
    scored = high_cost.predict_high_cost(bronze["inpatient"], str(tmp_path))
    assert_classifier_quality(
        scored,
        "is_high_cost",
        "probability",
        0.8,
        read_quality_metrics(spark, tmp_path),
    )

    masked_amounts = dict.fromkeys(
        ("clm_pmt_amt", "nch_prmry_pyr_clm_pd_amt"), F.lit("1")
    )
    features = high_cost.build_claim_features(
        bronze["inpatient"].withColumns(masked_amounts)
    )
    rescored = models.with_probability(
        models.load_model(str(tmp_path)), features, "probability"
    )
    recent = rescored.where("year(clm_from_dt) >= 2010")
    assert_same_rows(
        recent.select("clm_id", "probability"), scored.select("clm_id", "probability")
    )


def test_readmission_classifier_meets_min_auc(spark, bronze, tmp_path):
    scored = readmission.predict_readmission(bronze, str(tmp_path))
    assert_classifier_quality(
        scored, "readmitted", "risk", 0.6, read_quality_metrics(spark, tmp_path)
    )


def test_stay_features_are_point_in_time_correct(bronze):
    bronze_at_cutoff = {
        "inpatient": bronze["inpatient"].where("clm_from_dt <= '20090630'"),
        "beneficiary": bronze["beneficiary"].where("bronze_load_date <= '2009-06-30'"),
    }
    cutoff_features, full_features = (
        readmission.build_stay_features(tables).where(
            F.col("discharge_date") <= date(2009, 6, 30)
        )
        for tables in (bronze_at_cutoff, bronze)
    )
    assert_same_rows(
        cutoff_features.drop("readmitted"), full_features.drop("readmitted")
    )


def test_cost_model_beats_both_baselines_without_target_year_leakage(
    spark, bronze, tmp_path
):
    scored = next_year_cost.predict_next_year_cost(bronze, str(tmp_path))
    log_costs = np.log1p(scored.drop(PATIENT).toPandas().clip(lower=0))
    rmsle = np.sqrt((log_costs.sub(log_costs.actual_cost, axis=0) ** 2).mean())
    assert rmsle.predicted_cost <= 0.9 * min(
        rmsle.prior_cost, log_costs.actual_cost.std(ddof=0)
    )
    assert read_quality_metrics(spark, tmp_path).model_error == pytest.approx(
        rmsle.predicted_cost
    )

    def mask_target_year(feed, df):
        if feed == "beneficiary":
            death_date_expr = (
                "IF(year(bronze_load_date) < 2010, bene_death_dt, '20080101')"
            )
            return df.withColumn("bene_death_dt", F.expr(death_date_expr))
        return df.where(
            f"{'srvc_dt' if feed == 'prescription' else 'clm_from_dt'} < '2010'"
        )

    masked_bronze = {feed: mask_target_year(feed, df) for feed, df in bronze.items()}
    rescored = next_year_cost.predict_next_year_cost(
        masked_bronze, str(tmp_path / "blind")
    )
    masked, full = (
        dict(df.select(PATIENT, "predicted_cost").collect())
        for df in (rescored, scored)
    )
    assert masked == pytest.approx(full, rel=1e-6)


def test_segments_have_low_inertia_and_are_persisted(spark, bronze, tmp_path):
    patients = segment_patients(bronze, str(tmp_path)).toPandas()
    log_counts = np.log1p(patients[list(COUNT_COLUMNS)].to_numpy())
    labels = patients.segment_id.to_numpy()
    points = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    centroids = np.array(
        [points[labels == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()

    stored = (
        spark.read.parquet(str(tmp_path / "segments")).orderBy("segment_id").collect()
    )
    assert [row.patient_count for row in stored] == np.bincount(labels).tolist()
    assert np.allclose([row.centre for row in stored], centroids)


@pytest.mark.parametrize(
    ("column", "fraud", "signal"),
    [
        (
            "clm_pmt_amt",
            "string(try_cast(clm_pmt_amt AS DOUBLE) * 20)",
            "payment_level",
        ),
        ("icd9_dgns_cd_1", "'ZZZ'", "code_mix"),
    ],
)
def test_injected_anomaly_ranks_first_for_audit(bronze, column, fraud, signal):
    claims = bronze["outpatient"]
    claim_counts = claims.where("prvdr_num != ''").groupBy("prvdr_num").count()
    provider_id = (
        claim_counts.orderBy(F.desc("count"), "prvdr_num").take(10)[-1].prvdr_num
    )
    # The fraud is synthetic, injected only for this test.
    altered = F.when(F.col("prvdr_num") == provider_id, F.expr(fraud)).otherwise(
        F.col(column)
    )
    scores = anomalies.score_facilities(
        {"outpatient": claims.withColumn(column, altered)}
    )
    top_ranked = scores.where("audit_rank = 1").select("prvdr_num", "top_signal")
    assert top_ranked.collect() == [(provider_id, signal)]


def test_top_regional_anomaly_score_far_exceeds_median(spark, sample_dir):
    ranked = queries.regional_provider_anomalies(spark, sample_dir)
    claims = spark.read.parquet(f"{sample_dir}/regional_claims.parquet").where(
        "prvdr_num != ''"
    )
    total_claims, max_score, median_score = ranked.selectExpr(
        "sum(claim_count)", "max(anomaly_score)", "median(anomaly_score)"
    ).first()
    assert total_claims == claims.count()
    assert max_score > 4 * median_score
