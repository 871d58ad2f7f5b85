"""Exact summary statistics, computed from value counts.

Spark's exact ``percentile`` holds all of a group's values in one buffer. This module instead counts values before
the shuffle and derives quantiles from a range-partitioned cumulative count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    skewness,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from foldwright.operators.frames import (
    group_by_column,
    create_local_table,
    to_long_form,
    name_at,
)
from foldwright.operators.ordering import running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    dtype: str = "double",
    **sum_columns: str,
) -> DataFrame:
    """Return the count ``n`` of each ``value`` per ``column_name``, including nulls, in a single scan.

    Each extra keyword argument maps an output column name to the input column to sum.
    """
    long_df = to_long_form(df, columns, [*by, *sum_columns.values()], dtype)
    counts = long_df.groupBy(*by, "position", "value").agg(
        count("*").alias("n"),
        *[F.sum(column).alias(name) for name, column in sum_columns.items()],
    )
    return counts.select(
        *by,
        name_at(columns, "position").alias("column_name"),
        "value",
        "n",
        *sum_columns,
    )


def pad_column_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-count row per column, so that every column appears in the summary even if the table is empty."""
    padding = create_local_table(
        counts.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, n bigint",
    )
    return counts.unionByName(padding.coalesce(1), allowMissingColumns=True)


def summarise_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute n, mean, sample std, minimum, interpolated quartiles and maximum per group.

    ``counts`` holds the count ``n`` per group and ``value``. Nulls are ignored, but all-null groups still get a row.
    """
    value, n = col("value"), col("n")
    counts = counts.withColumn("n", when(value.isNotNull(), n).otherwise(0))
    cumulative_df = running_totals(counts, by, ["value"], {"n": n, "sum": value * n})
    mean = try_divide("sum_total", "n_total")
    is_constant = F.min(value) == F.max(value)
    sum_squares = when(is_constant, 0.0).otherwise(
        F.sum(n * (value - mean) * (value - mean))
    )
    return cumulative_df.groupBy(*by).agg(
        F.sum(n).alias("n"),
        when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
        sqrt(try_divide(sum_squares, F.sum(n) - 1)).alias("std"),
        F.min(value).alias("minimum"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("maximum"),
    )


def _quantile(probability: float) -> Column:
    position = f"((n_total - 1) * {probability}D)"
    lower = f"max(IF(n_before <= floor({position}), value, NULL))"
    upper = f"max(IF(n_before <= ceil({position}), value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`summarise_counts` statistics per group and ``column_name``."""
    counts = value_counts(df, columns, by)
    return summarise_counts(
        counts if by else pad_column_counts(counts, columns), [*by, "column_name"]
    )


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute n, mean, population variance and bias-corrected skewness per ``column_name`` in one aggregation.

    For a constant column, the mean is exactly its value, the variance is 0 and the skewness is null.
    """
    n = count("value")
    is_constant = F.min("value") == F.max("value")
    bias_correction = try_divide(sqrt(n * (n - 1.0)), n - 2)
    stats = group_by_column(df, columns).agg(
        n.alias("n"),
        when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
        when(is_constant, 0.0).otherwise(var_pop("value")).alias("variance"),
        when(~is_constant & (n > 2), skewness("value") * bias_correction).alias(
            "skewness"
        ),
    )
    return stats.select(
        name_at(columns, "position").alias("column_name"),
        "n",
        "mean",
        "variance",
        "skewness",
    )
