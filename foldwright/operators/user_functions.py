"""Apply user-defined pandas functions to columns, rows and groups. Data is passed in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from foldwright.operators.joins import LookupTable
from foldwright.session import rows_per_task
from foldwright.workspace import checkpoint, ship_package


@dataclass(frozen=True)
class ColumnFunction:
    """Adds the column ``name`` by applying a Series-to-Series function to one column."""

    name: str
    column: str
    function: Callable[[pd.Series], pd.Series]
    result_type: str

    def apply(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)

        @pandas_udf(self.result_type)
        def column_udf(values: pd.Series) -> pd.Series:
            return self.function(values)

        return df.withColumn(self.name, column_udf(self.column))


@dataclass(frozen=True)
class RowFunction:
    """Adds the column ``name`` by applying a DataFrame-to-Series function to several columns."""

    name: str
    columns: Sequence[str]
    function: Callable[[pd.DataFrame], pd.Series]
    result_type: str

    def apply(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)

        @pandas_udf(self.result_type)
        def row_udf(pdf: pd.DataFrame) -> pd.Series:
            return self.function(pdf)

        return df.withColumn(self.name, row_udf(struct(*self.columns)))


@dataclass(frozen=True)
class GroupFunction:
    """Adds the column ``name`` by reducing one column to a single value per group.

    The function receives two arrays: the group's distinct values and their counts. These fully describe an unordered
    group, and Spark can pre-aggregate them before the shuffle. If a group's distinct values exceed the per-task row
    limit, ``condense`` is required. It partially aggregates a bucket of the group into a few representative values
    and counts, such as the minimum and maximum for a range, or the mean and row count for an average.
    """

    name: str
    column: str
    function: Callable[[np.ndarray, np.ndarray], Any]
    result_type: str
    condense: (
        Callable[[np.ndarray, np.ndarray], tuple[Sequence, Sequence[int]]] | None
    ) = None

    def apply(self, df: DataFrame, group_key: str, row_key: str) -> DataFrame:
        ship_package(df.sparkSession)

        @pandas_udf(self.result_type)
        def group_udf(values: pd.Series, counts: pd.Series) -> pd.Series:
            return pd.Series([self.function(*group) for group in zip(values, counts)])

        entries = sort_array(collect_list(struct("value", "n")))
        groups = (
            self._bounded_counts(df, group_key)
            .groupBy(group_key)
            .agg(entries.alias("entries"))
        )
        results = groups.select(
            group_key, group_udf("entries.value", "entries.n").alias(self.name)
        )
        return LookupTable.of(results).attach(df, [group_key], row_key)

    def _bounded_counts(self, df: DataFrame, group_key: str) -> DataFrame:
        """Compute value counts, applying ``condense`` until every group is within the per-task row limit."""

        def condense_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
            values, counts = self.condense(pdf["value"].to_numpy(), pdf["n"].to_numpy())
            return pd.DataFrame(
                {
                    group_key: pdf[group_key].iloc[0],
                    "value": list(values),
                    "n": list(counts),
                }
            )

        limit = rows_per_task(df.sparkSession)
        prev_max_size = float("inf")
        counts = checkpoint(
            df.groupBy(group_key, col(self.column).alias("value")).agg(
                count("*").alias("n")
            )
        )
        while (
            max_size := counts.groupBy(group_key)
            .count()
            .select(F.max("count"))
            .first()[0]
            or 0
        ) > limit:
            if self.condense is None or max_size >= prev_max_size:
                raise ValueError(
                    f"a group has {max_size} distinct values; {self.name} needs a way to condense them"
                )
            bucketed_df = counts.withColumn(
                "piece", pmod(xxhash64("value", "n"), lit(max_size // limit + 1))
            )
            counts = checkpoint(
                bucketed_df.groupBy(group_key, "piece").applyInPandas(
                    condense_bucket, counts.schema
                )
            )
            prev_max_size = max_size
        return counts
