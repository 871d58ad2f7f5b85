"""Views of the prediction log. Each reduces the score arrays to the values it needs before the deduplication shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, max_by, size

from foldwright.functions.arrays import argmax
from foldwright.operators.metrics import log_loss

RUN_KEYS = ["task", "model"]
EVALUATION_KEYS = [*RUN_KEYS, "epoch", "split"]


def get_prediction_outcomes(log_df: DataFrame) -> DataFrame:
    """Return deduplicated records with valid labels, with their number of ``classes``, ``predicted`` class and ``loss``.

    Also supports streaming DataFrames, where previously seen keys are kept in the query's state.
    """
    outcomes_df = log_df.filter("truth >= 0 AND truth < array_size(scores)").select(
        "case_id",
        *EVALUATION_KEYS,
        "truth",
        size("scores").alias("classes"),
        argmax(col("scores")).alias("predicted"),
        log_loss(get("scores", "truth")).alias("loss"),
    )
    return outcomes_df.dropDuplicates(["case_id", *EVALUATION_KEYS])


def get_binary_scores(log_df: DataFrame) -> DataFrame:
    """Return distinct records that have two scores and a 0/1 label, with the positive-class ``score``."""
    binary_df = log_df.filter("array_size(scores) = 2 AND truth IN (0, 1)")
    return binary_df.selectExpr(
        "case_id", *EVALUATION_KEYS, "truth", "get(scores, 1) AS score"
    ).distinct()


def get_last_epoch_entries(
    log_df: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Return ``value`` at the latest epoch for each task, model and case."""
    return log_df.groupBy(*RUN_KEYS, "case_id").agg(
        max_by(value, "epoch").alias(output_col)
    )
