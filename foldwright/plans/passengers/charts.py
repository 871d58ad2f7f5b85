"""Aggregated data for passenger charts. Each result is small enough for any plotting tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwright.functions.numeric import bucketize
from foldwright.operators import distributions
from foldwright.operators.bootstrap import bootstrap_mean_intervals
from foldwright.operators.summaries import QUARTILES, describe, value_counts
from foldwright.plans.passengers.coding import (
    AGE_EDGES,
    FARE_EDGES,
    is_female,
    port_code,
    relative_count,
)
from foldwright.plans.passengers.features import (
    BANDED_FEATURES,
    passenger_banded_features,
)
from foldwright.sources.tables import read_train_test_union, read_table


def passenger_survival_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute survival rates by port, class and sex with 95% bootstrap confidence intervals."""
    passengers = read_table(spark, source, "passengers_train")
    return distributions.bootstrap_rate_intervals(
        passengers, "survived", ["embarked", "pclass", "sex"]
    )


def passenger_mean_intervals(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = ("fare", "age"),
    by: Sequence[str] = ("pclass", "sex"),
) -> DataFrame:
    """Compute group means with 95% bootstrap confidence intervals. Defaults to fare and age by class and sex."""
    return bootstrap_mean_intervals(
        read_table(spark, source, "passengers_train"), columns, by
    )


def passenger_age_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute age histograms with 20 equal-width bins for survivors and non-survivors."""
    passengers = read_table(spark, source, "passengers_train")
    return distributions.histogram(passengers, "age", ["survived"], bins=20).drop(
        "density"
    )


def passenger_fare_density_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a density histogram of fares per travel class, choosing the number of bins from the data."""
    return distributions.histogram(
        read_table(spark, source, "passengers_train"), "fare", ["pclass"]
    )


def passenger_age_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute age quartiles, whiskers and outlier counts per sex and class, across the training and test tables."""
    return distributions.box_stats(
        read_train_test_union(spark, source, "passengers"), "age", ["sex", "pclass"]
    )


def passenger_age_density(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the age density for survivors, non-survivors and each travel class."""
    unpivot_expr = (
        "stack(2, 'survived', survived, 'pclass', pclass) AS (feature, level)"
    )
    ages = read_table(spark, source, "passengers_train").selectExpr("age", unpivot_expr)
    return distributions.kernel_density(
        ages, "age", ["feature", "level"], reach=3
    ).drop(*QUARTILES)


def passenger_facet_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count passengers and survivors per level of each banded feature, faceted by travel class and sex."""
    facets = ["pclass", "sex"]
    features = [name for name in BANDED_FEATURES if name not in facets]
    counts = value_counts(
        passenger_banded_features(spark, source),
        features,
        facets,
        "int",
        survivors="survived",
    )
    return counts.selectExpr(
        "column_name AS feature",
        "value AS level",
        *facets,
        "n",
        "survivors",
        "survivors / n AS survival_rate",
    )


def passenger_age_violins(spark: SparkSession, source: str) -> DataFrame:
    """Compute split violin plot data for age by class and survival, scaling widths by count within each class."""
    passengers = read_table(spark, source, "passengers_train")
    group_cols = ["pclass", "survived"]
    densities = distributions.kernel_density(passengers, "age", group_cols, reach=2)
    peak = F.max("density").over(Window.partitionBy(*group_cols))
    max_count = F.max("n").over(Window.partitionBy("pclass"))
    width = (col("density") / peak * col("n") / max_count).alias("width")
    return densities.select(
        *group_cols, "point", "age", "density", width, "n", *QUARTILES
    )


def passenger_pair_grid(spark: SparkSession, source: str) -> DataFrame:
    """Count passengers by survival for every pair of seven encoded features."""
    features = {
        "pclass": col("pclass"),
        "sex": 1 - is_female(),
        "age_band": bucketize(col("age"), AGE_EDGES),
        "parch": col("parch"),
        "fare_band": bucketize(col("fare"), FARE_EDGES),
        "embarked": port_code(),
        "family_size": relative_count() + 1,
    }
    encoded_df = read_table(spark, source, "passengers_train").withColumns(features)
    return distributions.pair_counts(encoded_df, list(features), "survived")


def passenger_quantile_and_width_bins(spark: SparkSession, source: str) -> DataFrame:
    """Compute the survival rate for each fare quartile and each of five equal-width age bins."""
    passengers = read_table(spark, source, "passengers_train")
    edges = {"fare": [], "age": []}
    for row in describe(passengers, list(edges)).filter("n > 0").collect():
        equal_width_edges = [
            row.minimum + step * ((row.maximum - row.minimum) / 5)
            for step in range(1, 5)
        ]
        inner_edges = (
            [row.q25, row.q50, row.q75]
            if row.column_name == "fare"
            else equal_width_edges
        )
        edges[row.column_name] = [row.minimum, *inner_edges, row.maximum]
    return distributions.rates_by_bin(passengers, edges, "survived").withColumnRenamed(
        "rate", "survival_rate"
    )
