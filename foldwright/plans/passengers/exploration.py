"""Exploratory analysis of the passenger tables and survival rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from foldwright.functions.numeric import log_or_zero
from foldwright.functions.text import dotted_word
from foldwright.operators.correlation import correlation_matrix
from foldwright.operators.distributions import rates_below_thresholds
from foldwright.operators.frames import union_splits, tagged_union
from foldwright.operators.profiling import (
    crosstab,
    describe_categories,
    missing_profile,
    null_patterns,
    ranked_value_counts,
)
from foldwright.operators.summaries import describe, moments, value_counts
from foldwright.plans.passengers.coding import is_female, relative_count
from foldwright.plans.passengers.features import (
    BANDED_FEATURES,
    passenger_banded_features,
    impute_ages_by_title,
)
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_train_test_union, read_train_test, read_table

_MAX_AGE_THRESHOLD = 79


def passenger_null_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Report which passenger columns are null together in each split."""
    return union_splits(
        *map(null_patterns, read_train_test(spark, source, "passengers"))
    )


def passenger_text_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, distinct count and mode of each text column across both splits."""
    return describe_categories(
        read_train_test_union(spark, source, "passengers"),
        ["name", "sex", "ticket", "cabin", "embarked"],
    )


def passenger_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return ranked value counts for survival, class, sex, port and the high-cardinality ticket column."""
    passengers = read_table(spark, source, "passengers_train")
    return ranked_value_counts(
        passengers, ["survived", "pclass", "sex", "embarked", "ticket"]
    )


def passenger_grouped_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise survival, age and fare by travel class and sex, with exact quartiles."""
    return describe(
        read_table(spark, source, "passengers_train"),
        ["survived", "age", "fare"],
        ["pclass", "sex"],
    )


def passenger_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate port and class against sex and survival, including zero counts and marginal totals."""
    return crosstab(
        read_table(spark, source, "passengers_train"),
        ["embarked", "pclass"],
        ["sex", "survived"],
    )


def passenger_title_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return counts by sex, mean age and survival rate per title, to guide title grouping and age imputation."""
    passengers = read_table(spark, source, "passengers_train")
    return passengers.groupBy(dotted_word(col("name")).alias("title")).agg(
        F.sum(is_female()).alias("women"),
        F.sum(1 - is_female()).alias("men"),
        count_if(col("age").isNull()).alias("missing_ages"),
        avg("age").alias("mean_age"),
        avg("survived").alias("survival_rate"),
    )


def passenger_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of survival and the ten binned features, to find redundant features."""
    return correlation_matrix(
        passenger_banded_features(spark, source), ["survived", *BANDED_FEATURES]
    )


def passenger_raw_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate the numeric columns before binning, using pairwise-complete rows."""
    passengers = read_table(spark, source, "passengers_train")
    # Subtract the minimum id so that large ids stay distinct when cast to floating point.
    id_offset = (
        col("passengerid").cast("decimal(20)")
        - passengers.select(F.min("passengerid")).first()[0]
    )
    columns = [
        "passengerid",
        "survived",
        "pclass",
        "age",
        "sibsp",
        "parch",
        "fare",
        "age_filled",
    ]
    return correlation_matrix(
        impute_ages_by_title(passengers).withColumn("passengerid", id_offset), columns
    )


def passenger_cumulative_survival(spark: SparkSession, source: str) -> DataFrame:
    """Compute the survival rate below each age threshold, to show the survival advantage of children."""
    return _survival_below_age(read_table(spark, source, "passengers_train"))


def _survival_below_age(passengers: DataFrame) -> DataFrame:
    return rates_below_thresholds(
        passengers, "age", "survived", _MAX_AGE_THRESHOLD
    ).withColumnRenamed("positives", "survivors")


def passenger_exploration_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report missing values, summary statistics, survival rates and fare skewness, with one row per metric.

    Writes a table per section, plus ``class_by_survival``, ``sex_by_survival``, ``survival_below_age`` and
    ``ticket_frequencies``.
    """
    train, test = read_train_test(spark, source, "passengers")
    sections = {
        "missing": union_splits(
            _missing_value_stats(train), _missing_value_stats(test)
        ),
        "summary": lambda: union_splits(_summary_stats(train), _summary_stats(test)),
        "passengers": _group_stats(train, "double(n)"),
        "survival_rate": _group_stats(train, "try_divide(survivors, n)"),
        "skewness": _skewness_stats(train),
    }
    output_tables = Outputs(spark, output).tables(
        **sections,
        class_by_survival=lambda: crosstab(train, ["pclass"], ["survived"]),
        sex_by_survival=lambda: crosstab(train, ["sex"], ["survived"]),
        survival_below_age=lambda: _survival_below_age(train),
        ticket_frequencies=lambda: ranked_value_counts(train, ["ticket"]),
    )
    metrics = tagged_union("section", {name: output_tables[name] for name in sections})
    return metrics.select("split", "section", "item", "level", "value")


def _missing_value_stats(passengers: DataFrame) -> DataFrame:
    profile = missing_profile(passengers)
    return profile.selectExpr(
        "column_name AS item", "'percent' AS level", "missing_percent AS value"
    )


def _summary_stats(passengers: DataFrame) -> DataFrame:
    summary = describe(passengers, ["pclass", "age", "sibsp", "parch", "fare"])
    renamed = summary.withColumnsRenamed(
        {"column_name": "item", "n": "count", "minimum": "min", "maximum": "max"}
    )
    return renamed.unpivot("item", None, "level", "value")


def _group_stats(train: DataFrame, metric_sql: str) -> DataFrame:
    with_family_size = train.withColumn("family_size", relative_count() + 1)
    counts = value_counts(
        with_family_size,
        ["pclass", "sex", "embarked", "family_size"],
        dtype="string",
        survivors="survived",
    )
    totals = train.selectExpr("'all'", "'all'", "count(*)", "sum(survived)")
    level_counts = (
        counts.filter("value IS NOT NULL")
        .union(totals)
        .toDF("item", "level", "n", "survivors")
    )
    return level_counts.selectExpr(
        "'train' AS split", "item", "level", f"{metric_sql} AS value"
    )


def _skewness_stats(train: DataFrame) -> DataFrame:
    fares = train.select(
        col("fare").alias("raw"), log_or_zero(col("fare")).alias("log")
    )
    fare_moments = moments(fares, fares.columns)
    return fare_moments.selectExpr(
        "'train' AS split",
        "'fare' AS item",
        "column_name AS level",
        "skewness AS value",
    )
