"""Maintain a passenger table from CSV exports with duplicate, corrected and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.plans.passengers.ingest import REJECT_COLUMNS, parse_records
from foldwright.sources.outputs import Outputs
from foldwright.sources.schemas import PASSENGER_SCHEMA
from foldwright.sources.tables import stream_table
from foldwright.streaming.progress import run_available_now
from foldwright.streaming.upsert import UpsertTable

_VERSION_COLUMNS = ["exported_at", "line_id"]


def stream_passenger_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each passenger's most recently exported record, regardless of arrival order, and return the table.

    Maintains ``passengers`` and ``passengers_changes``, and adds each micro-batch's invalid lines to ``rejected_lines``.
    """
    records_df = parse_records(stream_table(spark, source, "passenger_lines"))
    outputs = Outputs(spark, output)
    schema = records_df.select(*PASSENGER_SCHEMA, *_VERSION_COLUMNS).schema
    target_table = UpsertTable(
        outputs, "passengers", schema, "passengerid", _VERSION_COLUMNS
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            outputs.table(
                f"rejected_lines/batch={batch_id}",
                batch_df.filter("status != 'ok'").select(*REJECT_COLUMNS),
            )
            target_table.merge(
                batch_df.filter("status = 'ok'").select(*schema.names), batch_id
            )
        finally:
            batch_df.unpersist()

    run_available_now(records_df.writeStream.foreachBatch(upsert_batch), outputs)
    return target_table.read().drop("exported_at")
