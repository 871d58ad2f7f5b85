"""Streaming loss and accuracy metrics over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.metrics import loss_and_accuracy
from foldwright.plans.scores.log import EVALUATION_KEYS, get_prediction_outcomes
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import stream_table
from foldwright.streaming.progress import run_available_now


def stream_running_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update and return the loss and accuracy for each model, epoch and split.

    Late records must be included and deduplicated, so there is no watermark: every record key is retained, evenly
    distributed across the state store. Each micro-batch overwrites the small ``metrics`` table from that state.
    """
    outputs = Outputs(spark, output)
    metrics_df = loss_and_accuracy(
        get_prediction_outcomes(stream_table(spark, source, "prediction_log")),
        EVALUATION_KEYS,
    )

    def write_metrics(batch_df: DataFrame, batch_id: int) -> None:
        outputs.table("metrics", batch_df)

    run_available_now(
        metrics_df.writeStream.outputMode("complete").foreachBatch(write_metrics),
        outputs,
    )
    return outputs.read("metrics", metrics_df.schema.toNullable().toDDL())
