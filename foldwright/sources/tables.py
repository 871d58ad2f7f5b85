"""Read input tables from a source directory and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.frames import union_splits
from foldwright.operators.imputation import non_finite_to_null
from foldwright.sources.csv_files import read_csv
from foldwright.sources.json_documents import read_json
from foldwright.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl
from foldwright.workspace import run_concurrently, exists


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def check_schema(df: DataFrame, schema: Schema, table: str) -> DataFrame:
    """Validate the declared columns and types, and lowercase the column names. Extra columns are allowed."""
    actual_types = {
        name.lower(): dtype.replace("timestamp_ntz", "timestamp")
        for name, dtype in df.dtypes
    }
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if list(actual_types) == df.columns else df.toDF(*actual_types)


def check_same_features(
    train_df: DataFrame, test_df: DataFrame, label_col: str
) -> None:
    """Raise if the training and test tables differ in column names or types, ignoring the label."""
    mismatched_cols = sorted(
        {name for name, _ in set(train_df.dtypes) ^ set(test_df.dtypes)} - {label_col}
    )
    if mismatched_cols:
        raise SchemaError(
            f"training and test tables differ in: {', '.join(mismatched_cols)}"
        )


def read_table(
    spark: SparkSession, source: str, table: str, checked: bool = True
) -> DataFrame:
    """Read ``<table>.parquet``, ``<table>.csv`` or ``<table>.json``, each either a file or a directory."""
    base_path = f"{source}/{table}"
    schema = TABLE_SCHEMAS[table]
    if exists(spark, f"{base_path}.parquet"):
        df = spark.read.parquet(f"{base_path}.parquet")
        return check_schema(df, schema, table) if checked else df
    if exists(spark, f"{base_path}.csv"):
        double_cols = [name for name, dtype in schema.items() if dtype == "double"]
        return non_finite_to_null(
            read_csv(spark, f"{base_path}.csv", schema), double_cols
        )
    if exists(spark, f"{base_path}.json"):
        return read_json(spark, f"{base_path}.json", schema)
    raise FileNotFoundError(
        f"{source} has no {table}.parquet, {table}.csv or {table}.json"
    )


def read_train_test(
    spark: SparkSession, source: str, dataset: str, checked: bool = True
) -> list[DataFrame]:
    """Read the training and test tables of a dataset, such as 'passengers'."""
    return run_concurrently(
        spark,
        lambda: read_table(spark, source, f"{dataset}_train", checked),
        lambda: read_table(spark, source, f"{dataset}_test", checked),
    )


def read_train_test_union(spark: SparkSession, source: str, dataset: str) -> DataFrame:
    """Return the union of a dataset's training and test tables, with a ``split`` column."""
    return union_splits(*read_train_test(spark, source, dataset))


def stream_table(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read a table's Parquet files as a stream. New files are picked up by the next micro-batch."""
    # Unlike a plain path, a glob can match a single file as well as a directory.
    glob_pattern = f"{source}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(glob_pattern)
    )
