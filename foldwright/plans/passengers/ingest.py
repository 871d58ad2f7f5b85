"""Ingest passenger data from raw CSV lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from foldwright.sources.csv_lines import infer_field_types, is_header, parse_lines
from foldwright.sources.outputs import Outputs
from foldwright.sources.schemas import PASSENGER_SCHEMA
from foldwright.sources.tables import read_table

log = logging.getLogger(__name__)

REJECT_COLUMNS = ("line_id", "file_name", "line_no", "status", "raw_line")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed passenger columns and a status, skipping headers and empty lines. Supports streaming."""
    return parse_lines(
        lines.filter("line_no != 1 AND raw_line != ''"),
        "raw_line",
        PASSENGER_SCHEMA,
        "passengerid",
    )


def passenger_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into typed passenger records, each with a parse status.

    Writes ``passengers``, ``rejected_lines`` and ``header_checks``. A file with an invalid or missing header is
    reported but still read, since each line is validated independently.
    """
    lines = read_table(spark, source, "passenger_lines")
    records = parse_records(lines)
    header_ok = bool_or(
        when(
            col("line_no") == 1, is_header(col("raw_line"), PASSENGER_SCHEMA)
        ).otherwise(False)
    )
    output_tables = Outputs(spark, output).tables(
        header_checks=lines.groupBy("file_name").agg(header_ok.alias("header_ok")),
        passengers=records.filter("status = 'ok'").select("line_id", *PASSENGER_SCHEMA),
        rejected_lines=records.filter("status != 'ok'").select(*REJECT_COLUMNS),
    )
    if (
        invalid_header_count := output_tables["header_checks"]
        .filter("NOT header_ok")
        .count()
    ):
        log.warning(
            "%d files do not start with the expected header", invalid_header_count
        )
    accepted = output_tables["passengers"].select(
        "line_id", lit("ok").alias("status"), *PASSENGER_SCHEMA
    )
    return accepted.unionByName(
        output_tables["rejected_lines"].select("line_id", "status"),
        allowMissingColumns=True,
    )


def passenger_csv_type_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer field types per input file, to detect schema mismatches before loading."""
    lines = read_table(spark, source, "passenger_lines").filter("line_no != 1")
    return infer_field_types(lines, "raw_line", len(PASSENGER_SCHEMA), ["file_name"])
