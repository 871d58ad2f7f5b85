"""Run a streaming query with the ``availableNow`` trigger."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from foldwright.sources.outputs import Outputs


def run_available_now(writer: DataStreamWriter, outputs: Outputs) -> None:
    """Process all available input in micro-batches sized by the source's limits, checkpointing progress."""
    query = (
        writer.option("checkpointLocation", outputs.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
