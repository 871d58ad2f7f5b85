"""Read and write CSV files that have a header row and escape quotes by doubling them."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.sql_text import quoted
from foldwright.operators.frames import with_expressions
from foldwright.sources.schemas import Schema, to_ddl

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read CSV files whose headers and values must match the schema. Without a schema, infer it in an extra pass."""
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    return (
        reader.csv(path, schema=to_ddl(schema))
        if schema
        else reader.csv(path, inferSchema=True)
    )


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Return an empty DataFrame with the header's columns. Only the first line is read."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).limit(0)


def read_csv_with_sentinel(
    spark: SparkSession,
    path: str,
    schema: Schema,
    columns: Collection[str],
    sentinel: int,
) -> DataFrame:
    """Read CSV files, replacing a numeric missing-value sentinel with null in the given columns.

    Exports write the sentinel as -1 or -1.0 even in integer columns, so those are read as strings and then cast.
    """
    integer_cols = [name for name in columns if schema[name] in ("int", "bigint")]
    exprs = {name: quoted(name) for name in columns}
    for name in integer_cols:
        quoted_name = quoted(name)
        exprs[name] = (
            f"CAST(IF(contains({quoted_name}, '.') AND DOUBLE({quoted_name}) = {sentinel}, NULL, {quoted_name}) AS {schema[name]})"
        )
    typed_df = with_expressions(
        read_csv(spark, path, {**schema, **dict.fromkeys(integer_cols, "string")}),
        exprs,
    )
    return with_expressions(
        typed_df, {name: f"nullif({quoted(name)}, {sentinel})" for name in columns}
    )


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write CSV files with headers, optionally partitioned by the ``partition_by`` columns."""
    writer = df.write.options(**_CSV_OPTIONS, partitionOverwriteMode="static")
    writer.mode(mode).partitionBy(*partition_by).csv(path)
