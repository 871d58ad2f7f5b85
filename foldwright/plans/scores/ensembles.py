"""Ensemble, compare and export last-epoch scores from the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get

from foldwright.functions.text import format_decimal
from foldwright.operators.voting import member_agreement, soft_vote
from foldwright.plans.scores.log import RUN_KEYS, get_last_epoch_entries
from foldwright.sources.csv_files import read_csv
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_table


def score_soft_vote(spark: SparkSession, source: str) -> DataFrame:
    """Predict each case by averaging the last-epoch scores of all models that scored it."""
    prediction_log = read_table(spark, source, "prediction_log").filter(
        "scores IS NOT NULL"
    )
    return soft_vote(
        get_last_epoch_entries(prediction_log, col("scores"), "scores"),
        ["task", "case_id"],
    )


def score_member_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Measure pairwise model agreement per binary classification task, since diverse models make better ensembles."""
    prediction_log = read_table(spark, source, "prediction_log").filter(
        "array_size(scores) = 2"
    )
    predicted_labels = get_last_epoch_entries(
        prediction_log, expr("int(get(scores, 1) > get(scores, 0))"), "predicted"
    )
    return member_agreement(predicted_labels, ["task"], "case_id")


def prediction_file_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each binary classifier's last-epoch probabilities to six decimal places and return the exported rows.

    Writes CSV files with an ``id,target`` header under ``predictions``, partitioned by task and model.
    """
    prediction_log = read_table(spark, source, "prediction_log").filter(
        "array_size(scores) = 2"
    )
    final_scores = get_last_epoch_entries(prediction_log, get("scores", 1), "score")
    records = final_scores.select(
        *RUN_KEYS,
        col("case_id").alias("id"),
        format_decimal(col("score"), 6).alias("target"),
    )
    output_dir = Outputs(spark, output).prediction_files(
        "predictions", records, partition_by=RUN_KEYS
    )
    # Empty partition values are written to the default partition, which reads back as null.
    return (
        read_csv(spark, output_dir, dict(records.dtypes))
        .fillna("", RUN_KEYS)
        .select(*records.columns)
    )
