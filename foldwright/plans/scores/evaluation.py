"""Evaluation metrics for logged models, per epoch and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col

from foldwright.functions.numeric import log_odds, sigmoid
from foldwright.operators import metrics
from foldwright.operators.calibration import fit_sigmoids
from foldwright.plans.scores.log import (
    EVALUATION_KEYS,
    RUN_KEYS,
    get_prediction_outcomes,
    get_binary_scores,
)
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_table
from foldwright.workspace import checkpoint

_EARLY_STOPPING_PATIENCE = 5


def score_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the confusion matrix for each model, epoch and split, including zero counts."""
    return metrics.confusion_matrix(
        get_prediction_outcomes(read_table(spark, source, "prediction_log")),
        EVALUATION_KEYS,
        col("classes"),
    )


def score_macro_f1(spark: SparkSession, source: str) -> DataFrame:
    """Compute accuracy and macro F1, which weights all classes equally."""
    return metrics.macro_f1(
        get_prediction_outcomes(read_table(spark, source, "prediction_log")),
        EVALUATION_KEYS,
    )


def score_log_loss(spark: SparkSession, source: str) -> DataFrame:
    """Compute learning curves: log loss and accuracy for each model, epoch and split."""
    return metrics.loss_and_accuracy(
        get_prediction_outcomes(read_table(spark, source, "prediction_log")),
        EVALUATION_KEYS,
    )


def score_normalized_gini(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact normalized Gini coefficient for each binary classifier."""
    scores_df = get_binary_scores(read_table(spark, source, "prediction_log"))
    return metrics.ranking_quality(scores_df, EVALUATION_KEYS, "score", "truth")


def score_early_stopping(spark: SparkSession, source: str) -> DataFrame:
    """Find each run's early stopping epoch and best epoch by validation loss, with a patience of five epochs."""
    validation_df = get_prediction_outcomes(
        read_table(spark, source, "prediction_log").filter("split = 'valid'")
    )
    return metrics.stopping_points(
        validation_df.groupBy(*RUN_KEYS, "epoch").agg(avg("loss").alias("loss")),
        RUN_KEYS,
        _EARLY_STOPPING_PATIENCE,
    )


def score_calibration(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a sigmoid calibration (Platt scaling) to each binary classifier's validation margins.

    Writes ``calibrated_scores`` for all records used in the fit.
    """
    validation_df = get_binary_scores(
        read_table(spark, source, "prediction_log").filter("split = 'valid'")
    )
    margins_df = checkpoint(validation_df.withColumn("margin", log_odds(col("score"))))
    group_keys = [*RUN_KEYS, "epoch"]
    coefficients_df = fit_sigmoids(margins_df, group_keys, "margin", "truth")
    calibrated = sigmoid(col("slope") * col("margin") + col("intercept")).alias(
        "calibrated"
    )
    calibrated_df = margins_df.join(broadcast(coefficients_df), group_keys).select(
        *group_keys, "case_id", "truth", "score", calibrated
    )
    Outputs(spark, output).table("calibrated_scores", calibrated_df)
    return coefficients_df
