"""Shared test helpers for running SQL on stored tables and comparing tables regardless of row order."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, source: str | Path) -> pa.Table:
    """Run a query in DuckDB with the source directory's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_stored_table(directory: str | Path, table_name: str) -> pd.DataFrame:
    """Read an input table or a job's output table into pandas without Spark."""
    path = Path(directory) / table_name
    return pq.read_table(path if path.exists() else f"{path}.parquet").to_pandas()


def read_csv_folder(directory: Path) -> pd.DataFrame:
    """Read and concatenate all CSV files in a directory, with every column as strings."""
    return pd.concat(
        [pd.read_csv(path, dtype=str) for path in sorted(directory.glob("*.csv"))],
        ignore_index=True,
    )


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, optionally sorting by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sort_cols = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {name}"
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
        return
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type}, expected {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-8, atol=1e-10, err_msg=name
        )
    else:
        assert (
            actual.filter(pc.not_equal(actual, expected))[:5].to_pylist() == []
        ), f"values differ in {name}"


def auc(labels, scores) -> float:
    """Compute the area under the ROC curve, using average ranks for ties."""
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def majority_baseline_accuracy(labels) -> float:
    """Return the accuracy of always predicting the majority class."""
    return pd.Series(np.asarray(labels)).value_counts(normalize=True).max()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_and_count_jobs(spark: SparkSession, action: Callable[[], object]) -> tuple:
    """Run an action and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
