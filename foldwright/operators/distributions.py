"""Statistics for plotting: histograms, box plots, densities, violin plots, confidence intervals and joint counts.

Rows are first aggregated to counts per group and value, so later stages scale only with the number of distinct
values. Rows with a null value or a null group key are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    raise_error,
    sequence,
    shiftrightunsigned,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from foldwright.functions.numeric import bucketize
from foldwright.operators.correlation import column_pairs
from foldwright.operators.frames import create_local_table, name_at
from foldwright.operators.joins import LookupTable
from foldwright.operators.summaries import QUARTILES, summarise_counts, value_counts
from foldwright.workspace import checkpoint

_MAX_AUTO_BINS = 50


def _counts_and_summary(
    df: DataFrame, column: str, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    values = df.select(*by, col(column).cast("double").alias("value")).dropna()
    counts = checkpoint(values.groupBy(*by, "value").agg(count("*").alias("n")))
    return counts.withColumnRenamed("n", "rows"), summarise_counts(counts, by)


def _auto_bin_count() -> Column:
    """Choose the bin count with the Freedman-Diaconis rule, or the square-root rule if the IQR is zero."""
    width = 2 * (col("q75") - col("q25")) / F.pow("n", 1 / 3)
    num_bins = ceil(try_divide(col("maximum") - col("minimum"), width))
    return least(coalesce(num_bins, floor(sqrt("n"))), lit(_MAX_AUTO_BINS)).cast("int")


def histogram(
    df: DataFrame, column: str, by: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute equal-width bins over each group's range, with ``lo``, ``hi``, count ``n`` and unit-area ``density``.

    Bins are left-closed, and the last also includes its right edge. If omitted, ``bins`` is estimated from the data.
    """
    counts, summary = _counts_and_summary(df, column, by)
    padding = when(col("minimum") == col("maximum"), 0.5).otherwise(0.0)
    ranges = summary.select(
        *by,
        col("n").alias("total"),
        (lit(bins) if bins else _auto_bin_count()).alias("bins"),
        (col("minimum") - padding).alias("start"),
        (col("maximum") + padding).alias("stop"),
    )
    bin_specs = LookupTable.of(
        ranges.withColumn("width", expr("(stop - start) / bins"))
    )
    # Rounding in the division can put an edge value one bin off, so correct the index against the reported edges.
    bin_counts = (
        bin_specs.attach(counts, by, "value")
        .withColumn("guess", expr("floor(try_divide(value - start, width))"))
        .withColumn(
            "shift",
            expr(
                "int(value >= start + (guess + 1) * width) - int(value < start + guess * width)"
            ),
        )
        .groupBy(*by, expr("int(least(guess + shift, bins - 1))").alias("bin"))
        .agg(F.sum("rows").alias("n"))
    )
    all_bins = bin_specs.table.withColumn("bin", expr("explode(sequence(0, bins - 1))"))
    return all_bins.join(bin_counts, [*by, "bin"], "left").selectExpr(
        *by,
        "bin",
        "start + bin * width AS lo",
        "IF(bin = bins - 1, stop, start + (bin + 1) * width) AS hi",
        "coalesce(n, 0) AS n",
        "try_divide(coalesce(n, 0), total * width) AS density",
    )


def box_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers at the most extreme values within 1.5 IQR of the box, and the ``outliers`` count."""
    counts, summary = _counts_and_summary(df, column, by)
    quartiles = LookupTable.of(summary.select(*by, "n", *QUARTILES))
    is_inlier = expr(
        "value BETWEEN q25 - 1.5D * (q75 - q25) AND q75 + 1.5D * (q75 - q25)"
    )
    return (
        quartiles.attach(counts, by, "value")
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_lo"),
            F.max(when(is_inlier, col("value"))).alias("whisker_hi"),
            F.sum(when(is_inlier, 0).otherwise(col("rows"))).alias("outliers"),
        )
    )


def kernel_density(
    df: DataFrame, column: str, by: Sequence[str], reach: float, grid_size: int = 100
) -> DataFrame:
    """Estimate a Gaussian kernel ``density`` per group on a uniform grid, with Scott's ``bandwidth``, n and quartiles.

    The grid extends ``reach`` bandwidths past the minimum and maximum. Groups with one distinct value are omitted.
    """
    counts, summary = _counts_and_summary(df, column, by)
    with_bandwidth = summary.where("minimum < maximum").withColumn(
        "bandwidth", col("std") * F.pow("n", -0.2)
    )
    padding = reach * col("bandwidth")
    step = ((col("maximum") + padding) - (col("minimum") - padding)) / (grid_size - 1)
    grids = LookupTable.of(
        with_bandwidth.withColumns({"start": col("minimum") - padding, "step": step})
    )
    grid_value = col("start") + col("point") * col("step")
    distance = (grid_value - col("value")) / col("bandwidth")
    kernel_sums = (
        grids.attach(counts, by, "value")
        .where("bandwidth > 0")
        .withColumn("point", explode(sequence(lit(0), lit(grid_size - 1))))
        .groupBy(*by, "point")
        .agg(F.sum(col("rows") * exp(-0.5 * distance * distance)).alias("mass"))
    )
    density = expr("mass / (n * bandwidth * sqrt(2 * pi()))").alias("density")
    return grids.attach(kernel_sums, by, "point").select(
        *by, "point", grid_value.alias(column), density, "bandwidth", "n", *QUARTILES
    )


def bootstrap_rate_intervals(
    df: DataFrame,
    label_col: str,
    by: Sequence[str],
    resamples: int = 1000,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each group's positive ``rate`` for a 0/1 label, with a percentile bootstrap interval (``lo``, ``hi``).

    The positive count in a resample of 0/1 values is binomial, so it is sampled from the group's counts without
    resampling any rows. Sampling is seeded by the group key. For non-binary values use ``bootstrap_mean_intervals``.
    """

    @pandas_udf("lo double, hi double")
    def compute_interval(
        sizes: pd.Series, rates: pd.Series, seeds: pd.Series
    ) -> pd.DataFrame:
        quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
        bounds = [
            np.quantile(
                np.random.default_rng(seed).binomial(n, rate, resamples), quantiles
            )
            / n
            for n, rate, seed in zip(sizes, rates, seeds)
        ]
        return pd.DataFrame(bounds, columns=["lo", "hi"])

    validated_label = when(col(label_col).isin(0, 1), col(label_col)).otherwise(
        raise_error(f"{label_col} must be 0 or 1")
    )
    groups = (
        df.dropna(subset=[*by, label_col])
        .groupBy(*by)
        .agg(count("*").alias("n"), avg(validated_label).alias("rate"))
    )
    intervals = groups.withColumn(
        "ends", compute_interval("n", "rate", shiftrightunsigned(xxhash64(*by), 1))
    )
    bounds = least("ends.lo", "rate").alias("lo"), greatest("ends.hi", "rate").alias(
        "hi"
    )
    return intervals.select(*by, "n", "rate", *bounds)


def pair_counts(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Compute joint counts by label for every pair of integer features, including self-pairs."""
    pairs = list(combinations_with_replacement(features, 2))
    counts = df.groupBy(*features, label_col).agg(count("*").alias("n"))
    paired = column_pairs(counts, pairs, [label_col, "n"], "int").dropna()
    features_a, features_b = zip(*pairs)
    return (
        paired.groupBy("position", "x", "y", label_col)
        .agg(F.sum("n").alias("n"))
        .select(
            name_at(features_a, "position").alias("feature_a"),
            name_at(features_b, "position").alias("feature_b"),
            col("x").alias("value_a"),
            col("y").alias("value_b"),
            label_col,
            "n",
        )
    )


def rates_below_thresholds(
    df: DataFrame, column: str, label_col: str, max_threshold: int
) -> DataFrame:
    """Compute n, positives and rate for the rows strictly below each ``threshold`` from 1 to ``max_threshold``.

    The ``curve_`` columns hold the mean, population standard deviation, minimum and maximum of all the rates.
    """
    first_threshold = floor(greatest(col(column), lit(0))).cast("int") + 1
    increments = df.where(col(column) < max_threshold).groupBy(
        first_threshold.alias("start")
    )
    increments = increments.agg(
        count("*").alias("n"), F.sum(label_col).alias("positives")
    )
    zero_row = create_local_table(
        df.sparkSession, [(1, 0, 0)], "start int, n bigint, positives bigint"
    )
    curve = checkpoint(
        increments.union(zero_row)
        .withColumn("threshold", explode(sequence("start", lit(max_threshold))))
        .groupBy("threshold")
        .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
        .withColumn("rate", try_divide("positives", "n"))
    )
    agg_funcs = {
        "curve_mean": avg,
        "curve_std": stddev_pop,
        "curve_min": F.min,
        "curve_max": F.max,
    }
    summary = curve.select(
        *[agg_func("rate").alias(name) for name, agg_func in agg_funcs.items()]
    ).first()
    return curve.withColumns(
        {name: lit(summary[name]).cast("double") for name in agg_funcs}
    )


def rates_by_bin(
    df: DataFrame, edges: Mapping[str, Sequence[float]], label_col: str
) -> DataFrame:
    """Compute the count and positive ``rate`` for each bin of each ``feature``, including empty bins.

    Bins are right-closed, and the first also includes its left edge. Edges are deduplicated.
    """
    edges = {feature: sorted(set(values)) for feature, values in edges.items()}
    bins = create_local_table(
        df.sparkSession,
        [
            (feature, i, *bounds)
            for feature, values in edges.items()
            for i, bounds in enumerate(pairwise(values))
        ],
        "feature string, bin int, lo double, hi double",
    )
    binned = df.select(
        label_col,
        *[
            bucketize(col(name), values[1:-1]).alias(name)
            for name, values in edges.items()
        ],
    )
    counts = value_counts(binned, list(edges), dtype="int", positives=label_col)
    rates = counts.selectExpr(
        "column_name AS feature", "value AS bin", "n", "positives / n AS rate"
    )
    return bins.join(rates, ["feature", "bin"], "left").fillna({"n": 0})
