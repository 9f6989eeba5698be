"""Helpers for training, saving, applying and evaluating the predictive models.

Each job saves its fitted model to ``output_dir/model``, scores with the saved copy, and writes
holdout evaluation metrics to ``output_dir/quality``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.reshape import union_by_name
from claimlake.runtime import materialize
from claimlake.sources.tables import write_table

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 1 << 15
_MAX_ITERATIONS = 40
# Number of bins in the score histogram used to compute ROC AUC.
_SCORE_BINS = 10_000


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, output_dir: str
) -> PipelineModel:
    """Fit the pipeline, save the model, and return the reloaded copy."""
    pipeline.fit(train_df).write().overwrite().save(f"{output_dir}/model")
    return load_model(output_dir)


def load_model(output_dir: str) -> PipelineModel:
    """Load the model that a job saved under ``output_dir``."""
    return PipelineModel.load(f"{output_dir}/model")


def fit_classifier(
    examples: DataFrame,
    feature_cols: Collection[str],
    label_col: str,
    output_dir: str,
    penalty: float,
) -> PipelineModel:
    """Fit and save a logistic regression model for the boolean ``label_col``.

    String features are hashed, so no vocabulary is collected, and null or unseen values contribute
    nothing. ``penalty`` is the precision of a Gaussian prior on each coefficient (L2
    regularization): it shrinks the weights of rare codes, and weakens as the training set grows.
    """
    labeled = examples.selectExpr(*feature_cols, f"double({label_col}) AS label")
    # Add one featureless example per class so the fit is defined on single-class or empty data.
    pseudo_examples = examples.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label"
    )
    train_df = materialize(union_by_name([labeled, pseudo_examples]))
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            regParam=penalty / train_df.count(),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        ),
    ]
    return fit_and_save(Pipeline(stages=stages), train_df, output_dir)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the classifier's predicted probability of the positive class as ``output_col``."""
    probability = vector_to_array("probability")[1].alias(output_col)
    return model.transform(df).select(*df.columns, probability)


def evaluate_classifier(scored: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Summarize the labeled rows in one row: count, positive rate, mean score and ``roc_auc``."""
    histogram = (
        scored.dropna(subset=label_col)
        .groupBy(F.expr(f"floor({score_col} * {_SCORE_BINS}) AS bin"))
        .agg(
            F.expr(f"count_if({label_col}) AS positives"),
            F.expr(f"count_if(NOT {label_col}) AS negatives"),
            F.expr(f"sum({score_col}) AS scores"),
        )
    )
    negatives_below = "sum(negatives) OVER (ORDER BY bin) - negatives / 2 AS beaten"
    return histogram.selectExpr("*", negatives_below).selectExpr(
        "coalesce(sum(positives + negatives), 0) AS held_out_rows",
        "sum(positives) / sum(positives + negatives) AS positive_share",
        "sum(scores) / sum(positives + negatives) AS mean_score",
        "try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives)) AS roc_auc",
    )


def report_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Save and log a single row of model evaluation metrics."""
    saved_metrics = write_table(metrics, f"{output_dir}/quality")
    log.info(
        "Quality of the model in %s: %s", output_dir, saved_metrics.first().asDict()
    )
